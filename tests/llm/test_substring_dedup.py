"""Test prefix-doubling substring deduplication against brute-force n-gram counting."""

from collections import Counter
from random import Random
from unittest.mock import patch

import pytest

from tariffmill.llm import substring_dedup
from tariffmill.llm.substring_dedup import with_longest_repeat, remove_repeats
from tests.llm.corpus import make_documents_df, numbered, generate_text, words_of
from tests.support import in_order, rows_of


def reference_substring_dedup(texts: list[str | None], length: int) -> list[list[str]]:
    tokenized = list(map(words_of, texts))
    doc_ngrams = [
        [tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    repeat_positions = [
        {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(length)
        }
        for ngrams in doc_ngrams
    ]
    return [
        [word for pos, word in enumerate(words) if pos not in removed]
        for words, removed in zip(tokenized, repeat_positions)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(3)
    passages = [generate_text(rng, length) for length in (17, 18, 34, 35, 36, 90)]
    texts = [
        f"{generate_text(rng, 9)} {passage}\n{generate_text(rng, 5)}"
        for passage in passages * 2
    ]
    left = generate_text(rng, 18)
    right = generate_text(rng, 17)
    hot_passage = generate_text(rng, 40)
    texts += [
        # Both halves of this n-gram repeat, but the full n-gram only recurs across a document boundary, which doesn't count.
        f"{left} {right}",
        left,
        right,
        f"{left.split()[-1]} {right}",
        *(f"{generate_text(rng, 3)} {hot_passage}" for _ in range(200)),
        "la " * 35,
        "le\t" * 36,
        f"{generate_text(rng, 30_000)} {passages[-1].replace(' ', '  ')} {passages[-2].replace(' ', chr(0xA0), 9)}",
        None,
        "",
        " \n",
    ]
    return [
        *enumerate(texts),
        (None, f"{hot_passage} end"),
        (0, generate_text(rng, 50)),
        *[(-1, generate_text(rng, 60))] * 2,
    ]


@pytest.mark.parametrize("length", [3, 35])
def test_repeated_ngram_removal_matches_reference(large_scale, corpus, length):
    with patch.multiple(
        substring_dedup, _BLOCK_WORDS=100, _TEXT_BYTES_PER_BUCKET=50_000
    ):
        deduped_df = remove_repeats(make_documents_df(large_scale, corpus), length)
    actual = rows_of(deduped_df, "doc_id", "text", "n_words", "n_removed")
    expected_words = reference_substring_dedup([text for _, text in corpus], length)
    expected = [
        (id, words, n_words := len(words_of(text)), n_words - len(words))
        for (id, text), words in zip(corpus, expected_words)
    ]
    assert in_order(
        (id, words_of(text), *counts) for id, text, *counts in actual
    ) == in_order(expected)


def test_preserves_whitespace_and_texts_without_repeats(spark):
    deduped_df = remove_repeats(
        numbered(spark, ["a\n\nx y z\tb  c x y z", "  d\ne ", None]), min_words=3
    )
    assert rows_of(deduped_df, "doc_id", "text", "removed_spans") == [
        (0, "a\n\nb  c ", [(1, 4), (6, 9)]),
        (1, "  d\ne ", []),
        (2, None, []),
    ]


def test_ngram_length_doubles_until_no_repeats_remain(spark):
    rng = Random(4)
    passages = [generate_text(rng, length) for length in (3, 7, 16)]
    texts = [f"{passage} {suffix}" for passage in passages for suffix in ("one", "two")]
    longest_repeats = rows_of(
        with_longest_repeat(numbered(spark, texts), min_words=4),
        "doc_id",
        "repeat_words",
    )
    assert longest_repeats == list(enumerate([0, 0, 4, 4, 16, 16]))
