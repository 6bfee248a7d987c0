"""Incremental load: append the deliveries that no earlier run has fully loaded, regardless of how they are named."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from tariffmill.charging.charges import charge
from tariffmill.charging.rules import Rules
from tariffmill.concurrency import run_concurrently
from tariffmill.functions.money import sum_or_zero
from tariffmill.operators.lookups import (
    null_safe_join,
    find_existing_values,
    create_local_df,
    create_local_lookup,
)
from tariffmill.schemas import DELIVERY, LONG, TEXT, build_schema
from tariffmill.sources.deliveries import assign_line_numbers
from tariffmill.sources.inbox import (
    Delivery,
    group_into_deliveries,
    assign_missing_file_numbers,
    open_inbox,
    open_locations,
)
from tariffmill.sources.records import ParsedLines, parse_lines
from tariffmill.sources.sheets import SHEET_FILES, read_sheets
from tariffmill.storage.folder import Folder
from tariffmill.storage.scratch import scratch_scope
from tariffmill.warehouse.constraints import is_accepted
from tariffmill.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def load_new_files(
    inbox: str, warehouse: Warehouse, pattern: str = "*", **sheet_paths: str
) -> DataFrame:
    """Register, charge and append the new deliveries under ``inbox``, and return the full delivery register.

    Numbering continues from the previous run, in code point order of file name. Once registered, a delivery is
    identified by its path. Rule sheets are read from ``inbox`` unless overridden by ``sheet_paths`` (see
    :func:`read_sheets`); files named like a sheet are not treated as deliveries. Existing facts are never modified.
    Retries are idempotent: the register is written last, and partial writes from an interrupted run are rolled back.
    """
    spark = warehouse.spark
    register = warehouse.deliveries.read()
    warehouse.create()
    discovered = group_into_deliveries(
        open_inbox(spark, inbox, pattern).inputFiles(), Folder(spark, inbox).uri
    )
    loaded_paths = find_existing_values(
        register, "path", [delivery.path for delivery in discovered]
    )
    sheet_names = {
        path.rpartition("/")[2]
        for path in (*SHEET_FILES.values(), *sheet_paths.values())
    }
    pending = [
        delivery
        for delivery in discovered
        if delivery.path not in loaded_paths and delivery.file_name not in sheet_names
    ]
    log.info(
        "%d of %d files in %s are new deliveries", len(pending), len(discovered), inbox
    )
    if pending:
        last_run_no, last_delivery_no = register.agg(
            zeroifnull(F.max("run_no")), zeroifnull(F.max("delivery_no"))
        ).first()
        with scratch_scope(spark):
            rules = Rules.parse(read_sheets(spark, inbox, **sheet_paths)).stored()
            _load_deliveries(
                assign_missing_file_numbers(pending, after=last_delivery_no),
                last_run_no + 1,
                rules,
                warehouse,
            )
    return warehouse.deliveries.read()


def build_register_entries(
    warehouse: Warehouse, deliveries: list[Delivery], run_no: int
) -> DataFrame:
    """Build register rows for the numbered ``deliveries``, leaving their totals null."""
    return create_local_df(
        warehouse.spark,
        [(d.file_name, d.path, run_no, d.file_no) for d in deliveries],
        DELIVERY,
    )


def _load_deliveries(
    deliveries: list[Delivery], run_no: int, rules: Rules, warehouse: Warehouse
) -> None:
    spark = warehouse.spark
    label = f"new-files-{run_no}"
    raw_lines = open_locations(
        spark, [part for delivery in deliveries for part in delivery.parts]
    )
    parsed = parse_lines(assign_line_numbers(raw_lines, deliveries))
    file_names = [(delivery.file_no, delivery.file_name) for delivery in deliveries]

    def with_file_name(df: DataFrame) -> DataFrame:
        return null_safe_join(
            df,
            create_local_lookup(
                spark, file_names, build_schema(file_no=LONG, file_name=TEXT)
            ),
            ["file_no"],
        )

    warehouse.facts.withdraw(label)
    charged = charge(parsed.records(), rules, warehouse.sectors.read())
    staged, _ = run_concurrently(
        spark,
        lambda: warehouse.stage_facts(charged, stored=warehouse.facts.read()),
        lambda: warehouse.quarantine.append(with_file_name(parsed.malformed()), label),
    )
    warehouse.rejects.append(with_file_name(staged.set_aside()), label)
    warehouse.facts.append(staged, label)

    totals = _compute_delivery_totals(parsed, staged.all_rows())
    entries = build_register_entries(warehouse, deliveries, run_no).drop(
        *totals.columns[1:]
    )
    warehouse.deliveries.append(entries.join(totals, "delivery_no", "left").fillna(0))


def _compute_delivery_totals(parsed: ParsedLines, validated: DataFrame) -> DataFrame:
    read_totals = parsed.receipts().select(
        "file_no", col("records").alias("records_read"), "malformed_lines"
    )
    load_totals = validated.groupBy("file_no").agg(
        count_if(is_accepted()).alias("rows_loaded"),
        count_if(~is_accepted()).alias("rows_rejected"),
        sum_or_zero(when(is_accepted(), col("calculated_rate"))).alias("loaded_sum"),
    )
    return read_totals.join(load_totals, "file_no", "left").withColumnRenamed(
        "file_no", "delivery_no"
    )
