"""End-of-run summary report."""

import logging
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from tariffmill.schemas import REPORT
from tariffmill.storage.folder import Folder
from tariffmill.storage.table import Table

log = logging.getLogger(__name__)


def run_report_script(
    spark: SparkSession, script: str, tables: Mapping[str, Table]
) -> DataFrame:
    """Run a SQL query, binding each ``{name}`` placeholder to the matching entry in ``tables``."""
    return spark.sql(
        script,
        **{
            name: table.read()
            for name, table in tables.items()
            if f"{{{name}}}" in script
        },
    )


def build_final_report(facts: DataFrame) -> DataFrame:
    """Return the row count and the mean, sum, min and max charge as one row, using the packaged SQL script."""
    script = (
        files(__package__).joinpath("sql/final_report.sql").read_text(encoding="utf-8")
    )
    return facts.sparkSession.sql(script, facts=facts)


def report_aggregates() -> list[Column]:
    """Return the :func:`build_final_report` metrics as aggregate expressions for grouped reports."""
    return [
        count("*").alias("row_count"),
        avg("calculated_rate").alias("charge_avg"),
        F.sum("calculated_rate").alias("charge_sum"),
        F.min("calculated_rate").alias("charge_min"),
        F.max("calculated_rate").alias("charge_max"),
    ]


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot a :func:`build_final_report` result into one row per metric, with its number, name and value."""
    metric_structs = [
        struct(
            lit(metric_no).alias("metric_no"),
            lit(name).alias("metric"),
            col(name).cast("double").alias("metric_value"),
        )
        for metric_no, name in enumerate(REPORT.names, start=1)
    ]
    return report.select(inline(array(*metric_structs)))


def write_report_file(report: Row | Mapping, folder: Folder, file_name: str) -> None:
    """Write a :func:`build_final_report` row to a new text file and to the log, one metric per line."""
    metrics = {
        metric: "none" if report[metric] is None else repr(report[metric])
        for metric in REPORT.names
    }
    text = "".join(f"{metric}: {value}\n" for metric, value in metrics.items())
    folder.write_text(file_name, text)
    log.info("report %s:\n%s", file_name, text)


def build_sector_report(facts: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return the report metrics for every sector in the dimension, with its share of total charges."""
    # The unpartitioned window is safe because there is only one row per sector.
    share = try_divide("charge_sum", F.sum("charge_sum").over(Window.partitionBy()))
    sector_metrics = (
        facts.groupBy("sector_id")
        .agg(*report_aggregates())
        .withColumn("charge_share", share)
    )
    return sectors.join(sector_metrics, "sector_id", "left").fillna({"row_count": 0})
