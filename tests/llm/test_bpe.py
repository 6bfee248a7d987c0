"""Test tree-merged BPE encoding against whole-text encoding by the tokenizers library."""

from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tariffmill.llm.bpe import (
    decode_documents,
    encode_documents,
    bisect_text,
    tokenizer_path,
)
from tariffmill.llm.plans import TOKENIZER_FILE
from tariffmill.llm.vocabulary import ID, Vocabulary
from tests.llm.corpus import make_documents_df, numbered, generate_text
from tests.support import frame, in_order, rows_of

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "'",
    "'ll",
    "'s",
    "!",
    "a",
    "aaaa",
    "the",
    "1",
    "é",
    "漢",
    "😀",
]
EDGE_CASE_FRAGMENTS += [
    "\xa0",
    "\x85",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "=" * 40,
    " " * 70,
    "0" * 50,
]
LONG_RUNS = [
    "a" * 100_003,
    " " * 100_001 + "x",
    "=" * 99_999,
    "😀" * 20_001,
    "ab" * 50_001,
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(Path(path).read_text(encoding="utf-8"))


def encode_by_tree_merge(
    vocabulary: Vocabulary, text: str, leaf_chars: int
) -> list[int]:
    return vocabulary.concatenate(
        [vocabulary.encode(leaf) for leaf in bisect_text(text, leaf_chars)]
    ).tolist()


@settings(max_examples=150, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 900))
def test_tree_merge_matches_library_for_any_split(
    vocabulary, library, seed, leaf_chars
):
    rng = Random(seed)
    text = "".join(
        rng.choices(
            rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 8)), k=rng.randint(0, 600)
        )
    )
    assert (
        encode_by_tree_merge(vocabulary, text, max(leaf_chars, len(text) // 40))
        == library.encode(text).ids
    )


@pytest.mark.parametrize("run", LONG_RUNS, ids=len)
def test_merge_window_expands_over_long_runs(vocabulary, library, run):
    assert encode_by_tree_merge(vocabulary, run, 5000) == library.encode(run).ids


def test_million_spaces_round_trip(vocabulary):
    assert (
        vocabulary.decode(vocabulary.encode(" " * 1_100_000 + "x"))
        == " " * 1_100_000 + "x"
    )


def test_encoding_matches_library_across_unicode_code_points(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    snippets = [f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    texts = ["".join(snippets[i : i + 500]) for i in range(0, len(code_points), 500)]
    assert [vocabulary.encode(text).tolist() for text in texts] == [
        enc.ids for enc in library.encode_batch_fast(texts)
    ]


def test_short_and_long_documents_round_trip(large_scale, library, path):
    long_text = generate_text(Random(11), 5000, "cc").replace(" ", "")
    rows = [
        (1, None),
        (2, ""),
        (None, " a<|endoftext|>b\0"),
        (3, "x" * 500),
        (4, "x" * 501),
    ]
    rows += [(5, long_text), (5, long_text), (6, long_text)]
    encoded_df = encode_documents(
        make_documents_df(large_scale, rows), path, round_trip=True, leaf_chars=500
    )
    ids = {text: library.encode(text or "").ids for _, text in rows}
    expected = [
        (id, text, np.array(ids[text], ID).tobytes(), len(ids[text]), text or "")
        for id, text in rows
    ]
    assert rows_of(
        encoded_df, "doc_id", "text", "token_ids", "n_tokens", "decoded"
    ) == in_order(expected)


def test_decoding_partial_characters_matches_library(spark, library, path):
    ids = library.encode("a😀<|endoftext|>").ids
    prefixes = [ids[:stop] for stop in range(len(ids) + 1)]
    df = frame(
        spark,
        [(None,), *((np.array(prefix, ID).tobytes(),) for prefix in prefixes)],
        "token_ids binary",
    )
    expected = [
        ("",),
        *((library.decode(prefix, skip_special_tokens=False),) for prefix in prefixes),
    ]
    assert rows_of(decode_documents(df, path), "decoded") == in_order(expected)


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        encode_documents(numbered(spark, []), tokenizer_path("word_bpe_49k.json"))
