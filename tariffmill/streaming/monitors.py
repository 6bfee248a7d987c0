"""Streaming aggregations that maintain running totals. The totals are kept in Spark's state store across restarts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, year
from pyspark.sql.streaming import StreamingQuery

from tariffmill.charging.charges import charge
from tariffmill.charging.rules import Rules
from tariffmill.functions.money import sum_or_zero
from tariffmill.loading.ledger import compute_file_totals, build_file_ledger
from tariffmill.reports.summary import report_aggregates
from tariffmill.storage.scratch import materialise
from tariffmill.storage.table import Table
from tariffmill.streaming.runner import (
    foreach_micro_batch,
    start,
    with_rocksdb_state_store,
)
from tariffmill.warehouse.constraints import is_invalid


def maintain_file_ledger(
    records_df: DataFrame, rules: Rules, ledger: Table, interval: str | None = None
) -> StreamingQuery:
    """Maintain the file ledger. The state has one row per file, and each micro-batch emits only the updated rows.

    A late file changes the running totals of all subsequent files, so they are recomputed from the stored ledger.
    """

    def process_batch(updates_df: DataFrame, _batch_label: str) -> None:
        ledger.replace(build_file_ledger(_upsert_totals(ledger, updates_df, "file_no")))

    writer = foreach_micro_batch(
        with_rocksdb_state_store(compute_file_totals(records_df, rules)),
        "update",
        process_batch,
    )
    return start(writer, ledger.folder, interval)


def maintain_running_report(
    records_df: DataFrame,
    rules: Rules,
    sectors_df: DataFrame,
    target: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite ``target`` after each micro-batch with the cumulative charge report by year and sector."""
    report_df = (
        charge(records_df, rules, sectors_df)
        .groupBy("charge_year", "sector_id")
        .agg(*report_aggregates())
    )
    writer = foreach_micro_batch(
        report_df, "complete", lambda batch_df, _batch_label: target.replace(batch_df)
    )
    return start(writer, target.folder, interval)


def maintain_daily_intake(
    records_df: DataFrame,
    rules: Rules,
    sectors_df: DataFrame,
    target: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain row counts, invalid counts and charge totals by arrival date, upserting the dates each batch changes."""
    daily_totals_df = (
        charge(records_df, rules, sectors_df, keep=["received_at"])
        .groupBy(col("received_at").cast("date").alias("received_day"))
        .agg(
            count("*").alias("rows_charged"),
            count_if(is_invalid()).alias("invalid_rows"),
            count_if(col("charge_year") < year("received_at")).alias("prior_year_rows"),
            sum_or_zero("calculated_rate").alias("charge_sum"),
        )
    )

    def process_batch(updates_df: DataFrame, _batch_label: str) -> None:
        target.replace(_upsert_totals(target, updates_df, "received_day"))

    return start(
        foreach_micro_batch(daily_totals_df, "update", process_batch),
        target.folder,
        interval,
    )


def _upsert_totals(table: Table, updates_df: DataFrame, key: str) -> DataFrame:
    """Return ``updates_df`` plus the rows of ``table`` with no match on ``key``, projected to the same columns."""
    updates_df = materialise(updates_df)
    return updates_df.union(
        table.read().join(updates_df, key, "left_anti").select(*updates_df.columns)
    )
