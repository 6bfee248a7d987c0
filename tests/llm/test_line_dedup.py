"""Test patience diff and the removal of duplicate line blocks from later documents."""

from itertools import pairwise
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tariffmill.llm import line_dedup
from tariffmill.llm.line_dedup import drop_common_blocks, remove_common_blocks
from tariffmill.llm.patience import align, find_copied_positions
from tests.llm.corpus import make_documents_df, numbered
from tests.support import in_order, rows_of


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_align_matches_equal_items_in_increasing_order(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert bool(matches) == bool(set(left) & set(right))
    assert align(left, left) == [(i, i) for i in range(len(left))]


def test_align_anchors_on_unique_items_and_extends_to_repeats():
    assert align("x}a}by", "z}a}b}") == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert align("abcd", "dabc") == [(0, 1), (1, 2), (2, 3)]


def test_align_anchors_on_rarest_items_when_none_are_unique():
    assert align("xaby", "pabqabr") == [(1, 1), (2, 2)]
    assert align("xaby", "paqabrabs") == [(1, 3), (2, 4)]
    assert align("xayaz", "paqar") == [(1, 1), (3, 3)]


@given(st.lists(st.integers(1, 9)), st.lists(st.integers(1, 9)), st.integers(1, 12))
def test_copied_positions_match_common_blocks_meeting_min_size(left, right, min_block):
    right_blocks = {
        tuple(right[start:stop])
        for stop in range(len(right) + 1)
        for start in range(stop)
    }
    in_common_block = {
        i
        for stop in range(len(left) + 1)
        for start in range(stop)
        if tuple(left[start:stop]) in right_blocks
        and sum(left[start:stop]) >= min_block
        for i in range(start, stop)
    }
    large_item_positions = {
        i for i, item in enumerate(left) if item >= min_block and item in right
    }
    copied_positions = set(
        find_copied_positions(left, right, sizes=left, min_block=min_block)
    )
    assert large_item_positions <= copied_positions == in_common_block


def test_fully_matches_long_reversed_and_repeated_sequences():
    all_positions = list(range(50_000))
    sizes = [1] * len(all_positions)
    assert (
        find_copied_positions(all_positions[::-1], all_positions, sizes, min_block=1)
        == all_positions
    )
    assert (
        find_copied_positions("ab" * 25_000, "xaby", sizes, min_block=2)
        == all_positions
    )


def test_removes_block_that_appears_twice_in_original_document(spark):
    block = "The first line of a block that is repeated.\nAnd its second line."
    original = f"Start.\n{block}\nMiddle.\n{block}\nEnd."
    deduped_df = drop_common_blocks(
        numbered(spark, [original, f"Own start.\n{block}\nOwn end."])
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        (0, original),
        (1, "Own start.\nOwn end."),
    ]


def test_removes_every_occurrence_of_block_from_later_document(spark):
    block = "A single line that is long enough to be a block of its own."
    deduped_df = drop_common_blocks(
        numbered(spark, [block, f"{block}\nOwn line.\n{block}"])
    )
    assert rows_of(deduped_df, "doc_id", "text") == [(0, block), (1, "Own line.")]


def test_removes_reordered_blocks(spark):
    first, second = (
        f"The opening of the {name} block.\nYes.\nThe end of the {name} block."
        for name in ("1st", "2nd")
    )
    deduped_df = drop_common_blocks(
        numbered(
            spark, [f"{first}\n{second}", f"{second}\nOwn line.\nYes.\nMore.\n{first}"]
        )
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        (0, f"{first}\n{second}"),
        (1, "Own line.\nYes.\nMore."),
    ]


def test_removes_duplicate_blocks_from_later_documents_only(spark):
    first = "The first long line."
    second = "The second long line."
    third = "A third line that is long too."
    cases = [
        (
            1,
            f"{first}\n{second}\nYes.\n{third}",
            f"{first}\n{second}\nYes.\n{third}",
            4,
            0,
        ),
        (
            2,
            f"Own start.\n  {first}\r\n\n{second}\n\nOwn end.",
            "Own start.\nOwn end.",
            4,
            2,
        ),
        (3, "Other.\nYes.\nMore.", "Other.\nYes.\nMore.", 3, 0),
        (
            4,
            f"{first}\nInserted.\n{second}\nYes.\n{third}\n",
            f"{first}\nInserted.",
            5,
            3,
        ),
        (None, f"\n{first}\n{second}\nYes.\n{third}", "", 4, 4),
        (5, None, None, 0, 0),
        (6, "", "", 0, 0),
        (7, " \n", " \n", 0, 0),
        *[
            (
                8,
                "A repeated row is not a copy of itself.",
                "A repeated row is not a copy of itself.",
                1,
                0,
            )
        ]
        * 2,
    ]
    deduped_df = remove_common_blocks(
        make_documents_df(spark, (case[:2] for case in cases)), min_block_chars=30
    )
    assert rows_of(
        deduped_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == in_order(c[:1] + c[2:] for c in cases)


def reference_block_dedup(texts: list[str], min_chars: int) -> list[str]:
    """Deduplicate by brute force, checking every block of lines against the blocks of all earlier documents."""
    seen, deduped = set(), []
    for lines in (tuple(text.split("\n")) for text in texts):
        spans = [
            (start, stop) for stop in range(len(lines) + 1) for start in range(stop)
        ]
        duplicate_positions = {
            i
            for start, stop in spans
            if lines[start:stop] in seen
            for i in range(start, stop)
        }
        seen |= {
            lines[start:stop]
            for start, stop in spans
            if sum(map(len, lines[start:stop])) >= min_chars
        }
        deduped.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_positions
            )
        )
    return deduped


def test_aligning_only_common_lines_matches_full_document_reference(large_scale):
    rng, lines_by_doc = Random(2), []
    for _ in range(150):
        lines = []
        for _ in range(rng.randint(1, 6)):
            source_lines = (
                rng.choice(lines_by_doc) if lines_by_doc and rng.random() < 0.5 else []
            )
            start = rng.randrange(len(source_lines) + 1)
            new_lines = [
                rng.choice(["}", "{", *[f"{rng.random():.9f}"] * 3])
                for _ in range(rng.randint(1, 3))
            ]
            lines += source_lines[start : start + rng.randint(1, 6)] or new_lines
        lines_by_doc.append(lines)
    texts = ["\n".join(lines) for lines in lines_by_doc]
    expected = reference_block_dedup(texts, min_chars=20)
    assert 30 < sum(map(str.__ne__, texts, expected)) < 150
    deduped_df = remove_common_blocks(
        numbered(large_scale, texts), min_block_chars=20, rare_holders=4
    )
    assert rows_of(deduped_df, "doc_id", "text") == list(enumerate(expected))
    with patch.object(line_dedup, "_PAIRS_PER_LANE", 2):
        salted_df = remove_common_blocks(
            numbered(large_scale, texts), min_block_chars=20, rare_holders=4
        )
    assert rows_of(salted_df, "doc_id", "text") == list(enumerate(expected))


def test_skew_join_salts_hot_document_pairs_and_replicates_its_lines(large_scale):
    shared_df = line_dedup._find_shared_lines(
        numbered(large_scale, ["Often.\nCopied."] * 401 + ["Copied once."] * 2)
    )
    with patch.object(line_dedup, "_PAIRS_PER_LANE", 100):
        pairs_df, lines_df = line_dedup._salt_for_skew_join(
            line_dedup._find_candidate_pairs(shared_df, 10, 20), shared_df
        )
    pairs_per_salt = rows_of(pairs_df.groupBy("earlier.id", "lane").count())
    assert [row[:2] for row in pairs_per_salt] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        (401, 0),
    ]
    assert max(count for *_, count in pairs_per_salt) < 130
    line_counts_df = (
        lines_df.filter("key.id in (0, 401)").groupBy("key.id", "lane").count()
    )
    assert rows_of(line_counts_df) == [
        (0, 0, 2),
        (0, 1, 2),
        (0, 2, 2),
        (0, 3, 2),
        (401, 0, 1),
    ]


def test_deduplicates_high_frequency_blocks_and_very_long_documents(spark):
    passage = "\n".join(f"Line {n} of a passage that is everywhere." for n in range(3))
    long_doc_lines = [
        f"This is line {n} of a very long document, and it is long enough."
        for n in range(20_000)
    ]
    texts = [*[passage] * 300, *(f"{passage}\nEnding {n}." for n in range(300))]
    texts += ["\n".join(long_doc_lines), "\n".join([*long_doc_lines[9:], "New."])]
    deduped_df = drop_common_blocks(numbered(spark, texts))
    expected = [
        (0, passage),
        *((300 + n, f"Ending {n}.") for n in range(300)),
        (600, texts[600]),
        (601, "New."),
    ]
    assert rows_of(deduped_df, "doc_id", "text") == expected


@pytest.mark.parametrize("copies", [2, 300])
def test_deduplicates_blocks_of_short_lines_first_seen_in_different_documents(
    spark, copies
):
    # Synthetic lines, each shorter than the minimum block size.
    lines = [
        "Sign up for the weekly tide tables",
        "The ferry is late again, we hear",
        "All rights reserved.",
    ]
    texts = [lines[0], lines[2], *["\n".join(lines)] * copies]
    assert rows_of(
        drop_common_blocks(numbered(spark, texts)), "doc_id", "text"
    ) == list(enumerate(texts[:3]))


def test_finds_moved_block_whose_items_first_appear_separately():
    assert find_copied_positions("abxyz", "b-a-xyz-ab", [1] * 5, min_block=2) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_removes_every_common_block_when_all_lines_are_frequent(large_scale):
    rng = Random(3)
    lines = [
        letter * size for letter, size in zip("abcdefgh", (1, 4, 9, 17, 25, 33, 49, 60))
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(300)]
    deduped_df = remove_common_blocks(numbered(large_scale, texts))
    assert rows_of(deduped_df, "doc_id", "text") == list(
        enumerate(reference_block_dedup(texts, 50))
    )
