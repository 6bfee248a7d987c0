"""Test source mixing against a reference water-filling implementation."""

from collections import Counter, defaultdict
from random import Random

import pytest

from tariffmill.llm.mixing import MixConfig, mix_sources, plan_mix, with_source_targets
from tests.llm.corpus import make_documents_df
from tests.support import frame, rows_of

RECIPE = MixConfig((5, 2, 1), volume=1.5, max_epochs=2)


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, epochs: float
) -> dict:
    """Allocate the budget by weight, cap sources at the epoch limit, and recursively reallocate the remainder."""
    shares = {
        source: budget * weights[source] / sum(weights[other] for other in sizes)
        for source in sizes
    }
    capped = {
        source: epochs * sizes[source]
        for source in sizes
        if shares[source] > epochs * sizes[source]
    }
    uncapped = {source: size for source, size in sizes.items() if source not in capped}
    return (
        capped
        | reference_budget_allocation(
            uncapped, weights, budget - sum(capped.values()), epochs
        )
        if capped
        else shares
    )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", None], [12, 1, 2, 3, 1, 1, 2], k=900
    )
    rows = [
        (i, "w " * int(rng.paretovariate(1.2) * 5), None, source)
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (900, None, None, "hot"),
        (901, " \t\n", None, "blank"),
        (None, "no id", None, "a"),
    ]
    return rows + edge_cases + [(902, "x", None, "a")] * 5


@pytest.fixture(scope="module")
def planned(large_scale, corpus):
    return plan_mix(make_documents_df(large_scale, corpus), RECIPE).collect()


def test_targets_match_reference_budget_allocation(corpus, planned):
    sizes = Counter()
    for _, text, _, source in corpus:
        sizes[source] += len((text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    assert len(planned) == len(corpus)
    assert {row.source: row.source_size for row in planned} == sizes
    targets = reference_budget_allocation(sizes, weights, 1.5 * sizes.total(), epochs=2)
    assert {row.source: row.target for row in planned} == pytest.approx(targets)


def test_source_target_error_is_bounded_by_largest_document(planned):
    rows_by_source = defaultdict(list)
    for row in planned:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        rate = rows[0].target / (rows[0].source_size or 1)
        assert all(abs(row.copies - rate) < 1 and row.copies <= 2 for row in rows)
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, corpus, planned):
    expected = Counter()
    for row in planned:
        expected[row.doc_id] += row.copies
    mixed_rows = rows_of(
        mix_sources(make_documents_df(spark, corpus[::-1]).repartition(3), RECIPE)
    )
    assert Counter(row[0] for row in mixed_rows) == +expected
    assert set(mixed_rows) <= set(corpus)


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    sources_df = frame(
        spark,
        [("a", 100), (None, 10), ("other", 50)],
        "source string, source_size long",
    )
    weights = {"a": 1, None: 3}
    assert rows_of(
        with_source_targets(sources_df, MixConfig(weights, 0.5, 2)), "target"
    ) == [(0,), (20,), (60,)]
    assert rows_of(
        with_source_targets(sources_df, MixConfig(weights, 9, 2)), "target"
    ) == [(0,), (20,), (200,)]


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_mix_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
