"""Load each batch atomically, emulating a table with constraints, and replay failed batches to recover their rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from tariffmill.charging.charges import charge
from tariffmill.charging.rules import Rules
from tariffmill.functions.money import sum_or_zero
from tariffmill.loading.batches import BATCH_KEY, DEFAULT_BATCH_SIZE, Batching
from tariffmill.loading.incremental import append_facts
from tariffmill.loading.ledger import aggregate_stored_by_batch
from tariffmill.operators.first_come import find_rejected_requests
from tariffmill.operators.hot_keys import prefilter_duplicate_keys
from tariffmill.storage.scratch import materialise, scratch_scope
from tariffmill.warehouse.constraints import is_accepted, is_invalid
from tariffmill.warehouse.store import Warehouse


def load_whole_batches(
    records: DataFrame,
    rules: Rules,
    warehouse: Warehouse,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Overwrite the facts with the batches an empty table would accept in sequence, and return each batch's outcome.

    A batch fails with ``invalid_row``, with ``repeated_id`` if it contains duplicate ids, or with ``already_stored``
    if it shares an id with an earlier committed batch. Outcomes are computed in bulk rather than sequentially.
    """
    with scratch_scope(warehouse.spark):
        numbered = Batching(records, batch_size).numbered()
        charged = materialise(
            charge(numbered, rules, warehouse.sectors.read(), keep=["batch_start"])
        )
        outcomes = materialise(_compute_batch_outcomes(charged))
        warehouse.forget_loads()
        warehouse.facts.replace(
            charged.join(
                outcomes.filter(col("outcome") == "committed"), BATCH_KEY, "left_semi"
            )
        )
        warehouse.batch_outcomes.replace(
            outcomes.join(aggregate_stored_by_batch(warehouse), BATCH_KEY, "left")
            .fillna(0)
            .withColumn("batch_size", lit(batch_size))
        )
    return warehouse.batch_outcomes.read().drop("batch_size")


def replay_lost_batches(
    records: DataFrame, rules: Rules, warehouse: Warehouse
) -> DataFrame:
    """Retry the batches that failed in :func:`load_whole_batches` at row level, and return per-batch recovery totals."""
    outcomes = warehouse.batch_outcomes.read()
    (batch_size,) = outcomes.select("batch_size").first() or [DEFAULT_BATCH_SIZE]
    retry_records = Batching(records, batch_size).records_of(
        outcomes.filter(col("outcome") != "committed")
    )
    validated = append_facts(
        charge(retry_records, rules, warehouse.sectors.read(), keep=["batch_start"]),
        warehouse,
    )
    return validated.groupBy(*BATCH_KEY).agg(
        count_if(is_accepted()).alias("rows_recovered"),
        count_if(~is_accepted()).alias("rows_rejected"),
        sum_or_zero(when(is_accepted(), col("calculated_rate"))).alias("recovered_sum"),
    )


def _compute_batch_outcomes(charged: DataFrame) -> DataFrame:
    batches = materialise(
        charged.groupBy(*BATCH_KEY).agg(
            bool_or(is_invalid()).alias("is_invalid"), count("*").alias("rows_offered")
        )
    )
    # In valid batches, only duplicate ids can cause a conflict, either within a batch or across batches.
    valid_batch_rows = charged.select(*BATCH_KEY, "id").join(
        batches.filter(~col("is_invalid")), BATCH_KEY, "left_semi"
    )
    duplicate_candidates = materialise(
        prefilter_duplicate_keys(valid_batch_rows, "id")
        .groupBy(*BATCH_KEY, "id")
        .count()
    )
    batches_with_duplicates = (
        duplicate_candidates.filter(col("count") > 1).select(*BATCH_KEY).distinct()
    )
    rejected_batches = find_rejected_requests(
        duplicate_candidates.join(batches_with_duplicates, BATCH_KEY, "left_anti"),
        BATCH_KEY,
        "id",
    )

    conflicts = batches_with_duplicates.withColumn("clash", lit("repeated_id"))
    conflicts = conflicts.union(
        rejected_batches.withColumn("clash", lit("already_stored"))
    )
    outcome = when(col("is_invalid"), "invalid_row").otherwise(
        coalesce("clash", lit("committed"))
    )
    return batches.join(conflicts, BATCH_KEY, "left").select(
        *BATCH_KEY, outcome.alias("outcome"), "rows_offered"
    )
