"""Audit ledger for a run: charges per batch and per file, with running totals across files.

Ledgers count all processed records, including invalid and duplicate ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, max_by, when

from tariffmill.charging.charges import price_records
from tariffmill.charging.rules import Rules
from tariffmill.functions.money import sum_or_zero
from tariffmill.functions.numbers import ceil_div
from tariffmill.loading.batches import (
    BATCH_KEY,
    DEFAULT_BATCH_SIZE,
    compute_batch_totals,
)
from tariffmill.operators.running import with_running_aggregates
from tariffmill.schemas import BATCH_LEDGER, FILE_LEDGER, READING
from tariffmill.warehouse.store import Warehouse

_RUNNING_TOTAL_COLUMNS = {"running_rows": "rows_charged", "running_sum": "charge_sum"}


def build_batch_ledger(
    charged: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return one ledger row per batch of ``charged`` records. Only the charges are shuffled, not full records."""
    totals = compute_batch_totals(charged, batch_size)
    return totals.withColumn("batch_end", col("batch_start") + batch_size).select(
        *BATCH_LEDGER.names
    )


def aggregate_stored_by_batch(warehouse: Warehouse) -> DataFrame:
    """Return ``rows_stored`` and ``stored_sum`` for each batch with rows in the fact table."""
    return (
        warehouse.facts.read(with_lineage=True)
        .groupBy(*BATCH_KEY)
        .agg(
            count("*").alias("rows_stored"),
            F.sum("calculated_rate").alias("stored_sum"),
        )
    )


def compute_file_totals(records: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate ``records``, ``rows_charged`` and ``charge_sum`` per file, for batch or streaming input."""
    # Pricing can fan out a record. Add a nulled copy that matches no rule to count each record once in the same scan.
    is_count_marker = col("is_twin")
    duplicated = records.withColumn("is_twin", explode(lit([False, True])))
    masked = duplicated.withColumns(
        {name: when(~is_count_marker, col(name)) for name in READING.names}
    )
    return (
        price_records(masked, rules)
        .groupBy("file_no")
        .agg(
            count_if(is_count_marker).alias("records"),
            count_if(~is_count_marker).alias("rows_charged"),
            sum_or_zero("calculated_rate").alias("charge_sum"),
        )
    )


def build_file_ledger(
    totals: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Add batch counts and running totals across files to the output of :func:`compute_file_totals`."""
    totals = totals.withColumn("batches", ceil_div(col("records"), batch_size))
    return with_running_aggregates(totals, _RUNNING_TOTAL_COLUMNS, ["file_no"]).select(
        *FILE_LEDGER.names
    )


def roll_up_ledger_by_file(batch_ledger: DataFrame) -> DataFrame:
    """Roll up a batch ledger to match :func:`build_file_ledger`, taking running totals from each file's last batch."""
    closing_totals = (
        max_by(name, "batch_start").alias(name) for name in _RUNNING_TOTAL_COLUMNS
    )
    sums = (
        F.sum(name).alias(name) for name in ("records", "rows_charged", "charge_sum")
    )
    file_totals = batch_ledger.groupBy("file_no").agg(
        count("*").alias("batches"), *sums, *closing_totals
    )
    return file_totals.select(*FILE_LEDGER.names)
