"""Snapshot an inbox and a warehouse into a dataset that any check, report or dry run can use."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import convert_timezone, lit

from tariffmill.concurrency import run_concurrently
from tariffmill.operators.lookups import materialize_lookup, null_safe_join
from tariffmill.sources.dataset import Dataset
from tariffmill.sources.deliveries import read_deliveries
from tariffmill.sources.inbox import DEFAULT_PATTERN
from tariffmill.sources.records import parse_lines
from tariffmill.sources.sheets import RuleSheets
from tariffmill.storage.scratch import scratch_scope
from tariffmill.warehouse.store import Warehouse


def take_snapshot(
    inbox: str,
    sheets: RuleSheets,
    warehouse: Warehouse,
    dataset: Dataset,
    proposals: DataFrame | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> None:
    """Write all tables of the new ``dataset``, using each file's modification time as its ``received_at``."""
    spark = warehouse.spark
    if proposals is None:
        proposals = sheets.tariffs.withColumn("proposal", lit("")).filter(lit(False))
    with scratch_scope(spark):
        lines = read_deliveries(spark, inbox, pattern)
        received_at = convert_timezone(None, lit("UTC"), F.max("saved_at"))
        arrival_times = materialize_lookup(
            lines.groupBy("file_no").agg(received_at.alias("received_at"))
        )
        tables = {
            "inbox_lines": lines,
            "consumptions": null_safe_join(
                parse_lines(lines).records(), arrival_times, ["file_no"]
            ),
            "fact_consumptions": warehouse.facts.read(),
            "dim_sectors": warehouse.sectors.read(),
            "tariff_rates": sheets.tariffs,
            "charge_caps": sheets.caps,
            "charge_floors": sheets.floors,
            "tariff_proposals": proposals,
        }
        run_concurrently(
            spark, *(partial(dataset.write, name, df) for name, df in tables.items())
        )
