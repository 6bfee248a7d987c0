"""Test cross-parsing against naive substring search, and language identification accuracy on unseen text."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tariffmill.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tariffmill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import SYLLABLES, make_documents_df, numbered, generate_text
from tests.support import rows_of


@given(
    st.text("abc", min_size=1, max_size=40), st.text("abcd", min_size=1, max_size=40)
)
def test_phrases_are_longest_matches_in_sample(sample, text):
    expected_starts = [0]
    for i in range(1, len(text)):
        if text[expected_starts[-1] : i + 1] not in sample:
            expected_starts.append(i)
    start_mask = SuffixAutomaton(sample.encode()).phrase_starts(
        np.frombuffer(text.encode(), np.uint8)[:, None]
    )
    assert np.flatnonzero(start_mask).tolist() == expected_starts


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on highly imbalanced language samples."""
    rng = Random(12)
    rows = [
        (None, generate_text(rng, 30, lang), lang)
        for lang in ["aa"] * 300 + ["bb"] * 2 + ["cc"] * 20
    ]
    return train_language_model(
        make_documents_df(
            spark, [*rows, (1, "unlabelled", None), (2, None, "dd"), (3, "12 34", "dd")]
        )
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, model):
    rng = Random(13)
    cases = [
        (generate_text(rng, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (3, 20, 400)
    ]
    cases += [
        (
            f"{generate_text(rng, 2000, 'aa')} {generate_text(rng, 200_000, 'bb').upper()}",
            "bb",
        )
    ]
    cases += [(text, "und") for text in (None, "", "12 + 3 = 15 😀")]
    docs_df = numbered(spark, (text for text, _ in cases))
    predictions = rows_of(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert model.languages == list(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == [lang for _, lang in cases]
    assert all(
        0.2 < score <= 1 if lang != "und" else score == 0
        for _, lang, score in predictions
    )


def test_drops_documents_in_unknown_languages(spark, model):
    docs_df = numbered(
        spark, [generate_text(Random(14), 10), None, "1234", "完全に別の言語です"]
    )
    assert rows_of(filter_by_language_score(docs_df, model), "doc_id") == [(0,)]
    assert rows_of(
        filter_by_language_score(docs_df, train_language_model(docs_df)), "doc_id"
    ) == [(0,), (3,)]


def test_ties_break_alphabetically_with_zero_score():
    languages, scores = LanguageModel({"y": ["same text"], "x": ["same text"]}).predict(
        ["some text"]
    )
    assert (languages, scores.tolist()) == (["x"], [0.0])
