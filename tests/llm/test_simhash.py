"""Test SimHash against a bitwise reference implementation and brute-force pairwise comparison."""

from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lower
from xxhash import xxh64_intdigest

from tariffmill.llm import simhash
from tariffmill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    numbered,
    generate_text,
    words_of,
)
from tests.support import rows_of


def slow_fingerprint(text: str | None) -> int:
    words = words_of(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(fingerprints: list[int], max_distance: int) -> list[tuple]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]
    return sorted(
        reference_connected_components(range(len(fingerprints)), edges).items()
    )


def test_fingerprints_and_groups_match_reference(spark):
    rng = Random(5)
    long_text = generate_text(rng, 3000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\ttwo",
        "ÉCOLE a b",
        "École A\x0bB",
        "école a b",
        "a\xa0b c d",
        "la " * 70_000,
    ]
    texts += [
        long_text,
        long_text.upper(),
        f"{long_text} and more",
        *(generate_text(rng, 40) for _ in range(20)),
    ]
    fingerprints = list(map(slow_fingerprint, texts))
    groups_df = near_duplicate_groups(numbered(spark, texts))
    assert [
        (id, value % 2**64) for id, value in rows_of(groups_df, "doc_id", "fingerprint")
    ] == list(enumerate(fingerprints))
    assert rows_of(groups_df, "doc_id", "component_id") == reference_simhash_groups(
        fingerprints, 3
    )
    assert reference_simhash_groups(fingerprints, 3)[12] == (12, 10)


@pytest.mark.parametrize(
    ("distance", "cell_variants"), [(3, 2**23), (3, 20_000), (4, 2**23)]
)
def test_groups_match_reference_across_bit_positions_and_cell_splits(
    large_scale, distance, cell_variants
):
    rng = Random(6)

    def flip_random_bits(value: int, count: int, bits: range) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    fingerprints = []
    for bits in (range(64), range(56, 64), range(48, 60), range(8)):
        for count in [*range(7)] * 4:
            fingerprints += [
                base := rng.getrandbits(64),
                flip_random_bits(base, count, bits),
            ]
    fingerprints += [
        flip_random_bits(base, rng.randint(2, 6), range(64)) for _ in range(300)
    ]
    for _ in range(12):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3, range(64)))
    rng.shuffle(fingerprints)

    documents_df = numbered(
        large_scale, (str(value - 2**64 * (value >= 2**63)) for value in fingerprints)
    )
    with patch.object(simhash, "fingerprint", lambda text, _words: text.cast("long")):
        groups_df = near_duplicate_groups(
            documents_df, max_distance=distance, cell_variants=cell_variants
        )
    assert rows_of(groups_df, "doc_id", "component_id") == reference_simhash_groups(
        fingerprints, distance
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(Random(seed), 50) for seed in range(3))
    rows = [
        (None, text_a),
        (7, text_a.upper()),
        (7, text_a),
        (7, text_a),
        (9, text_a),
        (7, text_b),
        (None, text_c),
        (3, None),
        (4, ""),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert set(rows_of(deduped_df, "doc_id", lower("text"))) == {
        (7, text_a),
        (7, text_b),
        (None, text_c),
        (3, None),
    }
    assert deduped_df.count() == 4
