"""Exact top-k search by integer inner product, using :mod:`~tariffmill.llm.block_index` for pruning.

Neither side is broadcast, because both can be large. Candidates are split into shards and queries into batches, and
each (shard, batch) tile is a search task of bounded size. Shards are processed in waves, so the replicated shuffle data
is never all on disk at once. Each query's current kth hit is the pruning threshold for the next wave, which emits only
hits that outrank it.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tariffmill.llm.batches import as_matrix
from tariffmill.llm.block_index import NO_SCORE, BlockIndex, fastest_exact_type
from tariffmill.llm.columns import is_finite_vector
from tariffmill.llm.groups import get_shuffle_partitions
from tariffmill.storage.scratch import (
    IterationCheckpointer,
    materialise,
    release_shuffles,
)

_QUERY = ["query_id", "query_tag"]
_TILE = ["shard", "batch"]
_QUERIES_AT_ONCE = 1024
_BLOCKS_PER_ID_RANGE = 4


@dataclass(frozen=True)
class TilingConfig:
    """Candidates per block, average candidates per shard and maximum queries per batch. These do not affect results."""

    block_rows: int = 32
    shard_rows: int = 16_384
    batch_rows: int = 16_384


def quantise(vector: Column, scale: int) -> Column:
    """Compute ``floor(scale * x)`` per component, cast to double. Null if the vector is null or any ``x`` is null or non-finite."""
    weights = transform(
        vector, lambda component: floor(component.cast("double") * scale)
    )
    return when(is_finite_vector(vector), weights)


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top ``k`` candidates for each query, excluding its own id and breaking ties by lowest id.

    Both inputs have ``vec_id`` and integer ``weights``; shorter vectors are zero-padded. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``. Rows with a null id, vector or weight are ignored.
    Queries are deduplicated, while duplicate candidates are ranked separately. Scores that overflow 64 bits saturate
    at the largest magnitude for their sign.
    """
    if k < 1:
        raise ValueError("k is 1 at least")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    num_shards = max(ceil(candidates.count() / tiling.shard_rows), 1)
    num_batches = _batch_count(queries, num_shards, tiling)

    id_range = floor(col("vec_id") / (tiling.block_rows * _BLOCKS_PER_ID_RANGE))
    sharded_candidates = candidates.withColumn(
        "shard", pmod(xxhash64(id_range), lit(num_shards))
    )
    batched_queries = queries.select(
        col("vec_id").alias("query_id"),
        xxhash64("weights").alias("query_tag"),
        col("weights").alias("terms"),
        pmod(xxhash64("vec_id", "weights"), lit(num_batches)).alias("batch"),
    )

    def search_wave(wave_queries: DataFrame, shard_ids: range) -> DataFrame:
        wave_candidates = sharded_candidates.filter(
            col("shard").between(shard_ids[0], shard_ids[-1])
        ).withColumn("batch", _explode_range(range(num_batches)))
        tiles = (
            wave_queries.withColumn("shard", _explode_range(shard_ids))
            .groupBy(*_TILE)
            .cogroup(wave_candidates.groupBy(*_TILE))
        )
        return tiles.applyInArrow(
            lambda batch, shard: _search_tile(batch, shard, k, tiling.block_rows),
            "query_id long, query_tag long, vec_id long, score long",
        )

    first_wave, *remaining_waves = _plan_shard_waves(
        num_shards, num_batches, get_shuffle_partitions(queries)
    )
    top_hits = _select_top_k_hits(search_wave(batched_queries, first_wave), k)
    checkpointer = IterationCheckpointer(queries.sparkSession)
    for wave in remaining_waves:
        with checkpointer.next():
            top_hits = materialise(top_hits)
        release_shuffles(queries.sparkSession)
        kth_hits = (
            top_hits.filter(col("rank") == k)
            .select(*_QUERY, "vec_id", "score")
            .toDF(*_QUERY, "kth_id", "kth_score")
        )
        top_hits = _select_top_k_hits(
            top_hits.drop("rank").union(
                search_wave(batched_queries.join(kth_hits, _QUERY, "left"), wave)
            ),
            k,
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall(
        "weights", lambda weight: weight.isNotNull()
    )
    return rows.filter(is_valid).select(
        col("vec_id").cast("long"), col("weights").cast("array<long>")
    )


def _batch_count(queries: DataFrame, num_shards: int, tiling: TilingConfig) -> int:
    """Return as few batches as the size limit and full parallelism allow, since each replicates all candidates."""
    num_queries = queries.count()
    batches_for_parallelism = min(
        ceil(get_shuffle_partitions(queries) / num_shards),
        ceil(num_queries / _QUERIES_AT_ONCE),
    )
    return max(ceil(num_queries / tiling.batch_rows), batches_for_parallelism, 1)


def _plan_shard_waves(num_shards: int, batches: int, num_tasks: int) -> list[range]:
    """Return the shard range for each wave. The first wave is small because it has no pruning thresholds yet.

    A wave has about ``num_shards`` tiles (one copy of the candidates), or one tile per task if that is more.
    """
    shards_per_wave = ceil(max(num_shards, num_tasks) / batches)
    return [
        range(*bounds)
        for bounds in pairwise(
            [
                0,
                *range(
                    min(isqrt(num_shards), shards_per_wave), num_shards, shards_per_wave
                ),
                num_shards,
            ]
        )
    ]


def _explode_range(values: range) -> Column:
    return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))


def _select_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy(*_QUERY).orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _search_tile(batch: pa.Table, shard: pa.Table, k: int, block_rows: int) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if batch.num_rows and shard.num_rows:
        weights = as_matrix(shard["weights"])
        terms = as_matrix(batch["terms"], weights.shape[1])
        query_ids = batch["query_id"].to_numpy()
        dtype = fastest_exact_type(terms, weights)
        index = BlockIndex(
            shard["vec_id"].to_numpy(), weights.astype(dtype), block_rows
        )
        thresholds = np.full((len(terms), 2), NO_SCORE)
        if "kth_id" in batch.column_names:
            thresholds = np.column_stack(
                [batch[name].fill_null(NO_SCORE) for name in ("kth_id", "kth_score")]
            )
        for start in range(0, len(terms), _QUERIES_AT_ONCE):
            chunk = slice(start, start + _QUERIES_AT_ONCE)
            hits.append(
                index.search(
                    query_ids[chunk], terms[chunk].astype(dtype), k, thresholds[chunk]
                )
            )
            hits[-1][0] += start

    query_indices, candidate_ids, scores = np.concatenate(hits, axis=1)
    return (
        batch.select(_QUERY)
        .take(query_indices)
        .append_column("vec_id", [candidate_ids])
        .append_column("score", [scores])
    )
