"""Test the plans and the corpus pipeline end to end on the sample tables."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tariffmill.llm import cross_checks, plans
from tariffmill.llm.bpe import tokenizer_path
from tariffmill.llm.pii.patterns import PII_KINDS, find_pattern_spans
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_same_table, rows_of


@pytest.fixture(scope="module")
def sample(sample_data):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(plans.TOKENIZER_FILE))


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (plans.repeated_passages, cross_checks.REPEATED_PASSAGES_SQL),
        (plans.archive_round_trip, cross_checks.ARCHIVED_PAGES_SQL),
        (plans.best_neighbours, cross_checks.TOP_K_NEIGHBOURS_SQL),
    ],
    ids=["passages", "archive", "neighbours"],
)
def test_plan_matches_cross_check_sql(spark, sample_data, plan, sql):
    assert_same_table(
        plan(spark, sample_data).toArrow(), run_corpus_sql(sql, sample_data)
    )


def test_identifies_language_of_held_out_documents(spark, sample_data, sample):
    held_out = plans.languages(spark, sample_data).filter("held_out").collect()
    assert len(held_out) > len(sample) / 4
    assert sum(
        row.lang_pred == sample[row.doc_id]["lang"] for row in held_out
    ) >= 0.95 * len(held_out)


def test_token_digests_match_tokenizers_library(spark, sample_data, sample, tokenizer):
    encodings = tokenizer.encode_batch(
        [row["text"] for row in sample.values()], add_special_tokens=False
    )
    expected = [
        (
            id,
            len(encoded),
            sha256(np.array(encoded.ids, "<u4")).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for (id, row), encoded in zip(sample.items(), encodings)
    ]
    assert rows_of(plans.token_round_trip(spark, sample_data)) == sorted(expected)


def test_reports_all_pii_pattern_matches_and_no_spans_for_clean_documents(
    spark, sample_data, sample
):
    for row in plans.personal_data(spark, sample_data).collect():
        spans = sorted(
            find_pattern_spans(sample[row.doc_id]["text"]),
            key=lambda span: (span.start, PII_KINDS.index(span.kind)),
        )
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span.kind == kind for span in spans) for kind in PII_KINDS
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(expected_spans)


def test_pipeline_deduplicates_mixes_and_tokenises_corpus(
    spark, sample_data, sample, tokenizer
):
    rows = corpus_pipeline.run(spark, sample_data).collect()
    texts = {
        row.doc_id: tokenizer.decode(
            np.frombuffer(row.token_ids, "<u4").tolist(), False
        )
        for row in rows
    }
    assert all(
        row.round_trips and row.n_chars == len(texts[row.doc_id]) for row in rows
    )
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert len(set(texts.values())) == len(texts) > 0.7 * len(sample)
    assert all(
        set(text.split("\n")) <= set(sample[id]["text"].split("\n"))
        for id, text in texts.items()
    )
    assert sum(text != sample[id]["text"] for id, text in texts.items()) > 0.02 * len(
        texts
    )
