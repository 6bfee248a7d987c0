"""Tests that compare distributed operators with plain Python implementations on skewed data."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, md5

from tariffmill.loading.batches import Batching
from tariffmill.operators.components import find_connected_components
from tariffmill.operators.first_come import find_rejected_requests
from tariffmill.operators.hot_keys import (
    prefilter_duplicate_keys,
    skew_join,
    split_hot_keys,
    with_min_per_key,
    mark_duplicates,
)
from tariffmill.operators.lookups import (
    BROADCAST_BYTES_CONF_KEY,
    fits_broadcast,
    null_safe_join,
    prefilter_by_keys,
)
from tariffmill.operators.ranks import (
    nearest_rank,
    number_band,
    text_band,
    get_values_at_ranks,
)
from tariffmill.operators.running import with_running_aggregates
from tariffmill.storage.scratch import materialise
from tests.support import frame, in_order, largest_task_share, rows_of, settings

SCHEMA = "key string, place long, amount long"


@pytest.fixture(scope="module")
def keyed():
    """Return rows ordered by ``place``. Over half share one hot key, and some have a null key."""
    rng = random.Random(3)
    keys = rng.choices(
        ["hot", None, *map(str, range(900))], [1500, 100, *[1] * 900], k=3000
    )
    return [(key, position, rng.randint(-50, 50)) for position, key in enumerate(keys)]


@pytest.fixture(scope="module")
def rows(large_scale, keyed):
    return materialise(
        frame(large_scale, random.Random(4).sample(keyed, len(keyed)), SCHEMA)
    )


def test_running_totals_by_group(rows, keyed):
    totals, expected = Counter(), []
    for key, position, amount in keyed:
        totals[key] += amount
        expected.append((position, totals[key]))
    running_df = with_running_aggregates(rows, {"total": "amount"}, ["place"], ["key"])
    assert rows_of(running_df, "place", "total") == expected
    assert largest_task_share(running_df.filter("key = 'hot'")) < 1


def test_global_running_minimum_in_descending_order(rows, keyed):
    running_min_df = with_running_aggregates(
        rows, {"lowest": "amount"}, [desc("place")], aggregate=F.min
    )
    expected = list(
        itertools.accumulate((amount for *_, amount in reversed(keyed)), min)
    )
    assert rows_of(running_min_df, "place", "lowest") == list(
        enumerate(reversed(expected))
    )


def test_only_hot_keys_are_split_off(rows, keyed):
    regular_df, hot_df = split_hot_keys(rows.dropna(), "key")
    assert rows_of(hot_df) == [row for row in keyed if row[0] == "hot"]
    assert split_hot_keys(regular_df, "key")[1] is None


def test_prefilter_keeps_rows_with_duplicate_keys(rows, keyed):
    counts = Counter(key for key, *_ in keyed)
    assert rows_of(prefilter_duplicate_keys(rows, "key")) == in_order(
        row for row in keyed if counts[row[0]] > 1
    )


def test_min_per_key_is_added_to_every_row(rows, keyed):
    min_by_key = {key: position for key, position, _ in reversed(keyed)}
    expected = [(position, min_by_key[key]) for key, position, _ in keyed]
    assert (
        rows_of(with_min_per_key(rows, "key", "place"), "place", "lowest") == expected
    )


@pytest.mark.parametrize("taken", [[], ["hot", "7", "8", "absent"]])
def test_mark_duplicates_ranks_earliest_eligible_row_first(
    large_scale, rows, keyed, taken
):
    seen, expected = set(), []
    for key, position, amount in keyed:
        is_eligible = key is not None and amount > -40
        status = "repeat" if key in seen else "taken" if key in taken else "first"
        expected.append((position, status if is_eligible else None))
        seen |= {key} if is_eligible else set()

    existing_keys_df = frame(large_scale, [(key,) for key in taken], "key string")
    marked_df = mark_duplicates(
        rows,
        "key",
        expr("key IS NOT NULL AND amount > -40"),
        ["place"],
        taken=existing_keys_df,
    )
    assert rows_of(marked_df, "place", "standing") == expected
    assert largest_task_share(marked_df) < 1 / 3


def test_values_at_ranks_match_exact_percentiles(large_scale):
    rng = random.Random(5)
    groups = {
        "spread": [rng.choice([-1, 1]) * rng.lognormvariate(0, 30) for _ in range(777)],
        "one band": [1e6 + rng.random() for _ in range(1000)],
        None: [7.5] * 900 + [0.0, -0.0, 1.7e308, -1.7e308],
        "single": [3.0],
    }
    percentiles = [1, 50, 99, 100]
    df = frame(
        large_scale,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value double",
    )
    result_df = get_values_at_ranks(
        df,
        ["name"],
        "value",
        {f"p{percent}": nearest_rank(percent) for percent in percentiles},
    )
    assert rows_of(result_df) == in_order(
        (
            name,
            len(values),
            *(
                sorted(values)[math.ceil(percent * len(values) / 100) - 1]
                for percent in percentiles
            ),
        )
        for name, values in groups.items()
    )


@pytest.mark.parametrize(
    ("band", "kind", "values"),
    [
        (
            number_band,
            "double",
            [-1.7e308, -2.0, -1e-9, 0.0, 5e-324, 0.99, 1.0, 1e15, 1.7e308],
        ),
        (
            text_band,
            "string",
            ["", " ", "A", "a", "abc", "abcd", "abé", "é", "\uffff", "😀"],
        ),
    ],
)
def test_range_buckets_are_monotonic(spark, band, kind, values):
    df = frame(spark, [(value,) for value in values], f"value {kind}")
    buckets = [bucket for _, bucket in rows_of(df.select("value", band("value")))]
    assert buckets == sorted(buckets)


def test_connected_components_of_chain_star_and_random_graphs(large_scale):
    rng = random.Random(6)
    edges = list(itertools.pairwise(rng.sample(range(100), 100)))
    edges += [(999, leaf) for leaf in range(200, 600)] + [(-5, -5)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    roots_df = find_connected_components(
        frame(large_scale, edges, "one long, other long")
    )
    assert rows_of(roots_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize("hot", ["hot", None])
def test_skew_join_spreads_hot_key_when_lookup_is_too_large_to_broadcast(
    large_scale, hot
):
    keys = [hot] * 400 + ["twice", "unknown"]
    lookup_rows = [(hot, 1), ("twice", 2), ("twice", 3), ("unused", 4)]
    df = frame(large_scale, enumerate(keys), "place long, key string")
    lookup_schema = "key string, amount long"
    joined_df = skew_join(
        df,
        materialise(frame(large_scale, lookup_rows, lookup_schema)),
        ["key"],
        ["place"],
        "left",
    )
    expected_regular_rows = [
        (400, "twice", 2),
        (400, "twice", 3),
        (401, "unknown", None),
    ]
    assert (
        rows_of(joined_df)
        == [(position, hot, 1) for position in range(400)] + expected_regular_rows
    )
    assert largest_task_share(joined_df) < 0.8


@pytest.mark.parametrize("claims_per_block", [70, 10_000])
def test_requests_are_processed_in_order_and_rejected_requests_hold_no_keys(
    spark, claims_per_block
):
    rng = random.Random(7)
    requests = [
        {f"link{request_no}", f"link{request_no + 1}"} for request_no in range(60)
    ]
    requests += [
        set(rng.choices(["hot", *map(str, range(150))], [40, *[1] * 150], k=3))
        for _ in range(70)
    ]
    claimed_keys, expected = set(), []
    for request_no, keys in enumerate(requests):
        if claimed_keys & keys:
            expected.append((request_no,))
        else:
            claimed_keys |= keys

    claims = [
        (request_no, key) for request_no, keys in enumerate(requests) for key in keys
    ]
    rejected_df = find_rejected_requests(
        frame(spark, claims, "request long, id string"),
        ["request"],
        "id",
        claims_per_block,
    )
    assert rows_of(rejected_df) == expected


def test_records_are_numbered_and_batched_despite_line_number_gaps(large_scale):
    rng, batch_size = random.Random(8), 10
    files = {
        -2: [-(2**63), -1, 0, 63, 64, 2**63 - 1],
        5: rng.sample(range(-200, 900), 700),
        6: [7],
        9: range(20),
    }
    expected = []
    batch_numbers = defaultdict(lambda: len(batch_numbers) + 1)
    for file_no, lines in files.items():
        for offset, line_no in enumerate(sorted(lines)):
            batch_start = offset // batch_size * batch_size
            expected.append(
                (
                    file_no,
                    line_no,
                    offset + 1,
                    len(expected) + 1,
                    batch_start,
                    batch_numbers[file_no, batch_start],
                )
            )

    positions = [
        (file_no, line_no) for file_no, lines in files.items() for line_no in lines
    ]
    batching = Batching(
        frame(large_scale, positions, "file_no long, line_no long"), batch_size
    )
    assert rows_of(batching.numbered_across_files()) == expected
    assert rows_of(batching.batches()) == list(batch_numbers)

    batch_keys = [(5, 60), (5, 70), (9, 10)]
    selected_df = batching.records_of(
        frame(large_scale, batch_keys, "file_no long, batch_start long")
    )
    assert rows_of(selected_df, "file_no", "line_no") == [
        row[:2] for row in expected if (row[0], row[4]) in batch_keys
    ]


def test_null_safe_join_matches_null_keys(spark):
    df = frame(spark, [(None, 1), ("a", 2), ("b", 3)], "key string, place int")
    lookup_df = frame(
        spark, [(None, "none"), ("a", "first")], "key string, name string"
    )
    assert rows_of(null_safe_join(df, lookup_df, ["key"], "left")) == [
        (None, 1, "none"),
        ("a", 2, "first"),
        ("b", 3, None),
    ]


def test_broadcast_threshold_applies_to_uncompressed_size(spark):
    compressed_df = materialise(
        spark.range(2000, numPartitions=1).select(lit("x" * 1000).alias("text"))
    )
    with settings(spark, {BROADCAST_BYTES_CONF_KEY: "100000"}):
        assert not fits_broadcast(compressed_df)
        assert fits_broadcast(materialise(compressed_df.limit(50)))


def test_prefilter_applies_only_to_small_key_sets(spark):
    large_df = materialise(
        spark.range(20_000).select(md5(col("id").cast("string")).alias("key"))
    )
    small_df = materialise(large_df.limit(5))
    with settings(spark, {BROADCAST_BYTES_CONF_KEY: "10000"}):
        assert rows_of(prefilter_by_keys(large_df, small_df, "key")) == rows_of(
            small_df
        )
        assert prefilter_by_keys(large_df, large_df, "key") is large_df
