"""Month-end close: postings, reversals caused by later deliveries, and closing balances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from tariffmill.functions.money import sum_or_zero
from tariffmill.operators.lookups import null_safe_join
from tariffmill.schemas import JOURNAL, MONTHLY_BALANCE, POSITION
from tariffmill.storage.scratch import materialise, scratch_scope
from tariffmill.warehouse.constraints import is_invalid, get_latest_per_id
from tariffmill.warehouse.store import Warehouse

POSTING, REVERSAL = "posting", "reversal"


def close_months(charged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the journal and monthly balances for ``charged``, which must have ``received_at``; return the balances."""
    staged_journal = warehouse.journal.stage(build_journal_entries(charged))
    with scratch_scope(warehouse.spark):
        staged_balances = warehouse.monthly_balances.stage(
            monthly_balances(staged_journal.kept())
        )
    warehouse.journal.replace(staged_journal)
    warehouse.monthly_balances.replace(staged_balances)
    return warehouse.monthly_balances.read()


def build_journal_entries(charged: DataFrame) -> DataFrame:
    """Build a posting for each row that is its id's latest valid row at month end, and a reversal once superseded.

    Rows are first deduplicated to one per id and month, so window partitions stay small even for a placeholder id.
    """
    valid_rows = charged.filter(~is_invalid()).select(
        "id",
        *POSITION.names,
        "charge_year",
        "rate",
        "calculated_rate",
        trunc("received_at", "month").alias("posted"),
    )
    id_window = Window.partitionBy("id").orderBy("posted")
    position = struct(*POSITION.names)
    postings = (
        get_latest_per_id(valid_rows, within=["posted"])
        .withColumn("is_latest", position == F.max(position).over(id_window))
        .filter("is_latest")
        .withColumn("reversed_in", lead("posted").over(id_window))
    )
    entry_months = create_map(lit(POSTING), "posted", lit(REVERSAL), "reversed_in")
    entries = postings.select("*", explode(entry_months).alias("entry", "close_month"))
    return entries.filter(col("close_month").isNotNull()).select(*JOURNAL.names)


def monthly_balances(journal: DataFrame) -> DataFrame:
    """Compute posted, reversed and closing row counts and amounts for each month and charge year with journal entries.

    Closing sums add active postings instead of subtracting reversals, so a large reversed charge leaves no
    floating-point error. This joins months to month intervals, whose number does not grow with the fact count.
    """
    intervals = materialise(
        journal.filter(col("entry") == POSTING)
        .groupBy(
            "charge_year",
            col("close_month").alias("since"),
            col("reversed_in").alias("until"),
        )
        .agg(count("*").alias("facts"), F.sum("calculated_rate").alias("amount"))
    )
    month = col("close_month")
    valid_from = col("since")
    valid_to = col("until")
    months = intervals.select(
        "charge_year",
        explode(array_compact(array(valid_from, valid_to))).alias("close_month"),
    )
    conditions = {
        "posted": valid_from == month,
        "reversed": valid_to == month,
        "closing": ~valid_to.eqNullSafe(month),
    }
    aggregations = [
        sum_or_zero(when(condition, col(column))).alias(f"{name}_{suffix}")
        for name, condition in conditions.items()
        for column, suffix in (("facts", "rows"), ("amount", "sum"))
    ]
    return (
        null_safe_join(intervals, months.distinct(), ["charge_year"])
        .filter(month.between(valid_from, coalesce(valid_to, month)))
        .groupBy("close_month", "charge_year")
        .agg(*aggregations)
        .select(*MONTHLY_BALANCE.names)
    )
