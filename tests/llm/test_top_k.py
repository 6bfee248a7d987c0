"""Test top-k search with block pruning against brute-force scoring."""

from math import floor
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tariffmill.llm import top_k
from tariffmill.llm.block_index import MAX_SCORE, BlockIndex
from tariffmill.llm.top_k import TilingConfig, quantise, search
from tests.llm.corpus import EMBEDDING_SCHEMA
from tests.support import frame, rows_of

WEIGHTS_SCHEMA = "vec_id long, weights array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query_weights in queries:
        scores = [
            (-sum(a * b for a, b in zip(query_weights, weights)), id)
            for id, weights in candidates
            if id != query_id
        ]
        hits += [
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(hits)


@pytest.mark.parametrize("k", [7, 1000])
def test_tiled_search_returns_exact_top_k_and_breaks_ties_by_lowest_id(large_scale, k):
    rng = Random(9)
    rows = [
        (id, [rng.randint(-2, 2) for _ in range(rng.choice([0, 3, 4, 4]))])
        for id in range(-50, 250)
    ]
    rows += [
        *((id, [2, 2, -1, 0]) for id in range(1000, 1150)),
        rows[60],
        (2**40, [2**30 + 1, 2**30 + 3]),
    ]
    queries = [rows[-1], *rows[:450:10]]
    invalid_rows = [(None, [9, 9]), (5000, None), (5001, [9, None])]
    tiling = TilingConfig(block_rows=4, shard_rows=150, batch_rows=20)
    hits_df = search(
        frame(large_scale, 2 * queries + invalid_rows, WEIGHTS_SCHEMA),
        frame(large_scale, rows + invalid_rows, WEIGHTS_SCHEMA),
        k,
        tiling,
    )
    assert rows_of(hits_df) == brute_force_top_k(queries, rows, k)


@given(st.integers(1, 5000), st.integers(1, 500), st.integers(1, 500))
def test_waves_cover_each_shard_once_with_bounded_tile_count(
    n_shards, n_batches, n_tasks
):
    waves = top_k._plan_shard_waves(n_shards, n_batches, n_tasks)
    assert [shard for wave in waves for shard in wave] == list(range(n_shards))
    assert all(
        0 < len(wave) * n_batches < max(n_shards, n_tasks) + n_batches for wave in waves
    )


def test_prunes_most_blocks_when_similar_vectors_are_clustered_by_id():
    rng = np.random.default_rng(10)
    weights = np.repeat(20 * np.eye(40), 50, axis=0) + rng.integers(-1, 2, (2000, 40))
    ids = np.arange(2000)
    index = BlockIndex(np.arange(2000), weights, block_rows=10)
    hits = index.search(ids[::100], weights[::100], k=5)
    rows = list(zip(ids.tolist(), weights.astype(int).tolist()))
    assert hits.T.tolist() == [
        [query_id // 100, id, score]
        for query_id, _, id, score in brute_force_top_k(rows[::100], rows, 5)
    ]
    assert index.blocks_scored < 0.05 * 20 * 200


def test_clamps_scores_on_int64_overflow_and_keeps_others_exact(spark):
    vectors_df = frame(
        spark,
        [(1, [2**32]), (2, [2**32]), (3, [-(2**32)]), (4, [2**30 + 1])],
        WEIGHTS_SCHEMA,
    )
    hits = rows_of(search(vectors_df.filter("vec_id = 1"), vectors_df, k=3))
    assert hits == [
        (1, 1, 2, MAX_SCORE),
        (1, 2, 4, 2**62 + 2**32),
        (1, 3, 3, -MAX_SCORE),
    ]


def test_chunked_query_batch_matches_brute_force(spark):
    rows = [(id, [id % 7 - 3, id % 5 - 2]) for id in range(60)]
    with patch.object(top_k, "_QUERIES_AT_ONCE", 2):
        hits_df = search(
            frame(spark, rows, WEIGHTS_SCHEMA), frame(spark, rows, WEIGHTS_SCHEMA), k=2
        )
    assert rows_of(hits_df) == brute_force_top_k(rows, rows, 2)


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [-0.001, 0.5, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("inf")],
    ]
    weights_df = frame(spark, enumerate(vectors), EMBEDDING_SCHEMA).select(
        "vec_id", quantise(col("embedding"), 64)
    )
    assert rows_of(weights_df) == list(
        enumerate([[floor(64 * x) for x in vectors[0]], [], None, None, None, None])
    )
