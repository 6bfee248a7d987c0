"""First-come, first-served key allocation: in order, each request acquires either all of its keys or none.

A request is rejected if an earlier *granted* request holds one of its keys. Rejected requests hold no keys,
so one decision can depend on a long chain of earlier ones.

Claims are range-partitioned into blocks of bounded size. Each iteration processes all blocks in parallel and
resolves the requests that do not depend on a pending request in an earlier block. A dependency chain therefore
costs one iteration per block it spans, rather than one per request.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tariffmill.operators.hot_keys import skew_join
from tariffmill.operators.running import SLICE_COLUMN, with_range_slices
from tariffmill.storage.scratch import (
    IterationCheckpointer,
    materialise,
    create_scratch_folder,
)

CLAIMS_PER_BLOCK = 200_000


def find_rejected_requests(
    claims_df: DataFrame,
    request_cols: Sequence[str],
    key_col: str,
    claims_per_block: int = CLAIMS_PER_BLOCK,
) -> DataFrame:
    """Return the rejected requests. ``claims_df`` has one row per request and key; ``request_cols`` define the order.

    Uncontested keys may be omitted. Each block has about ``claims_per_block`` claims and never splits a request.
    """
    spark = claims_df.sparkSession
    pending_count = claims_df.count()
    state_df = claims_df.select(
        *request_cols, col(key_col).alias("key"), lit("open").alias("verdict")
    )
    state_df = with_range_slices(
        state_df, request_cols, math.ceil(pending_count / claims_per_block)
    ).withColumnRenamed(SLICE_COLUMN, "block")
    checkpointer = IterationCheckpointer(spark)
    rejected_path = create_scratch_folder(spark).path
    while pending_count:
        with checkpointer.next():
            state_df = materialise(_resolve_block_claims(state_df, list(request_cols)))
        state_df.where(col("verdict") == "refused").select(*request_cols).write.parquet(
            rejected_path, mode="append"
        )
        pending_count = state_df.where(col("verdict") == "open").count()
    return (
        spark.read.schema(claims_df.select(*request_cols).schema)
        .parquet(rejected_path)
        .distinct()
    )


def _resolve_block_claims(state_df: DataFrame, request_cols: list[str]) -> DataFrame:
    """Run one iteration, returning each pending claim marked as ``granted``, ``refused`` or still ``open``."""
    output_cols = state_df.columns

    # Nested so that it is serialized by value and executors do not need this package installed.
    def resolve_block(block_pdf):
        """Resolve a block's requests in order. A key is pending while an earlier unresolved request may acquire it."""
        block_pdf = block_pdf.sort_values(request_cols)
        held_keys = set(block_pdf["key"][block_pdf["held"]])
        pending_keys = set(
            block_pdf["key"][block_pdf["first_block"] < block_pdf["block"]]
        )
        keys, verdicts = block_pdf["key"].tolist(), []
        for claim_count in block_pdf.groupby(request_cols).size():
            requested_keys = keys[len(verdicts) : len(verdicts) + claim_count]
            if not held_keys.isdisjoint(requested_keys):
                verdict = "refused"
            elif pending_keys.isdisjoint(requested_keys):
                verdict = "granted"
                held_keys.update(requested_keys)
            else:
                verdict = "open"
                pending_keys.update(requested_keys)
            verdicts += [verdict] * claim_count
        return block_pdf.assign(verdict=verdicts)[output_cols]

    key_states_df = (
        state_df.where(col("verdict") != "refused")
        .groupBy("key")
        .agg(
            F.min("block").alias("first_block"),
            bool_or(col("verdict") == "granted").alias("held"),
        )
    )
    pending_df = skew_join(
        state_df.where(col("verdict") == "open"),
        materialise(key_states_df),
        ["key"],
        salt=request_cols,
    )
    return pending_df.groupBy("block").applyInPandas(resolve_block, state_df.schema)
