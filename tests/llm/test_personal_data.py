"""Patterns against plain regular expressions, and the tagger on unseen text. All personal data here is made up."""

import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tariffmill.llm.pii import network
from tariffmill.llm.pii.crf import viterbi_decode, nll_and_gradients, may_have_tags
from tariffmill.llm.pii.detection import (
    find_personal_data,
    mask_spans,
    train_on_labels,
    train_on_patterns,
)
from tariffmill.llm.pii.examples import generate_synthetic_value, generate_weak_example
from tariffmill.llm.pii.patterns import (
    PII_KINDS,
    Span,
    find_pattern_spans,
    extract_plausible_spans,
)
from tariffmill.llm.pii.tagger import TrainingConfig
from tests.llm.corpus import make_documents_df, numbered, generate_text
from tests.support import frame, in_order, rows_of


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2])
        + sum(sum(extract_digits(str(2 * digit))) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [*"@.-+ (a_é٣0", "a@b.c", "@x.y", "1.2", "255.", "256.", "00007."]
TEXT_FRAGMENTS += ["4111 1111 ", "11111111", "+1 555", "0000000"]


@settings(max_examples=1500, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_patterns_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert find_pattern_spans(text) == expected


def test_very_long_runs_take_linear_time():
    assert (
        find_pattern_spans("a" * 10**6 + " " + "7" * 10**6 + ".1.1.1 " + "@a" * 10**5)
        == []
    )
    assert extract_plausible_spans("@a" * 10**5, Span("email", 0, 2 * 10**5)) == []
    assert (
        len(
            extract_plausible_spans(
                "202-555-0147 " * 10**4, Span("phone", 0, 13 * 10**4)
            )
        )
        == 10**4
    )


@pytest.mark.parametrize(
    ("kind", "text", "expected"),
    [
        ("phone", " (202) 555-0147\n", [("phone", "(202) 555-0147")]),
        (
            "card",
            "4111 1111 1111 1111 202-555-0147",
            [("card", "4111 1111 1111 1111"), ("phone", "202-555-0147")],
        ),
        ("card", "4111 1111 1111 1112", []),
        ("card", "1000 2000 3000 4000 5000 6000", []),
        ("phone", "0912391d7d2165884", []),
        ("badge", " ", []),
    ],
)
def test_extracts_plausible_values_from_tagged_span(kind, text, expected):
    spans = extract_plausible_spans(text, Span(kind, 0, len(text)))
    assert [(span.kind, text[span.start : span.end]) for span in spans] == expected


def test_digits_inside_checksum_are_not_a_phone_number():
    span = Span("phone", 3, 13)
    assert (
        extract_plausible_spans("9fe2025550147", span)
        == extract_plausible_spans("id 2025550147c0", span)
        == []
    )
    assert extract_plausible_spans("to 2025550147.", span) == [span]


def test_crf_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(15)
    emissions = rng.normal(size=(4, 3, 100))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += np.linspace(0, 12, 100)
    paths = np.array(list(product(range(3), repeat=4)))
    path_scores = (
        emissions[np.arange(4), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    best_paths = paths[path_scores.argmax(axis=0)].T
    assert (viterbi_decode(emissions, transitions) == best_paths).all()
    skip_mask = ~may_have_tags(emissions, transitions)
    assert skip_mask.any() and not best_paths[:, skip_mask].any()
    loss = (np.logaddexp.reduce(path_scores) - path_scores.max(axis=0)).sum()
    assert nll_and_gradients(emissions, transitions, best_paths)[0] == pytest.approx(
        loss
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    weights = network.Weights(
        *(array.astype(np.float64) for array in network.init_weights(5, 3, 2, 2, rng))
    )
    symbols = rng.integers(5, size=(6, 4))
    tags = rng.integers(3, size=(6, 4))
    loss, gradients = network.compute_gradients(weights, symbols, tags)
    for name, array in weights._asdict().items():
        delta = rng.normal(size=array.shape) * 1e-7
        perturbed_loss, _ = network.compute_gradients(
            weights._replace(**{name: array + delta}), symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradients, name) * delta).sum(), rel=1e-3
        )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(17)
    return train_on_patterns(
        numbered(
            spark,
            [None, *(generate_text(rng, 80, lang) for lang in ["aa", "bb"] * 150)],
        )
    )


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    rng = Random(18)
    texts, labels = zip(
        *(generate_weak_example(generate_text(rng, 300, "bb"), rng) for _ in range(60))
    )
    predictions = tagger.tag(texts)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predictions, labels)
    )
    assert true_positives >= 0.97 * max(
        sum(map(len, predictions)), sum(map(len, labels))
    )


def test_detects_spans_across_window_boundaries(tagger):
    address = "a.rather.long.name [at] some-mail [dot] example [dot] org"
    filler = generate_text(Random(19), 40)
    texts = [f"{filler[:offset]} {address} {filler}" for offset in range(130)]
    predictions = replace(tagger, window=112, margin=32).tag(texts)
    assert predictions == [
        [("email", offset + 1, offset + 1 + len(address))] for offset in range(130)
    ]


def test_tagger_supplements_patterns_without_false_positives(spark, tagger):
    non_pii_text = "On 2024-05-17 at 10:30 order 4111 1111 1111 1112 cost $1,234.50 from 999.1.1.1 "
    non_pii_text += generate_text(Random(20), 50_000)
    cases = [
        ("😀 ana@example.org and 10.0.0.1", "😀 <email> and <ip>", [True, True]),
        (
            "call (202) 555-0147 or +1 202 555 0148 now",
            "call <phone> or <phone> now",
            [False, True],
        ),
        (
            "write to ana [at] example [dot] org today",
            "write to <email> today",
            [False],
        ),
        (
            "at +1 (202) 555-0147 192.168.100.200 now",
            "at <phone> <ip> now",
            [False, True],
        ),
        (
            "pay 4111111111111111 5555555555554444 now",
            "pay <card> <card> now",
            [False, False],
        ),
        ("4111111111111111@example.org", "<email>", [True, True]),
        *((text, text, []) for text in (non_pii_text, "", None, None)),
    ]
    tagged_df = find_personal_data(
        make_documents_df(spark, ((None, text) for text, *_ in cases)), tagger
    )
    assert rows_of(
        tagged_df, "text", mask_spans(col("text"), col("spans")), "spans.is_base"
    ) == in_order(cases)


def test_adjacent_values_get_separate_spans(spark, tagger):
    rng, rows = Random(22), []
    for kinds in [*product(PII_KINDS, repeat=2)] * 30:
        prefix = generate_text(rng, 8)
        suffix = generate_text(rng, 8)
        values = " ".join(generate_synthetic_value(kind, rng) for kind in kinds)
        rows.append(
            (
                f"{prefix} {values} {suffix}",
                f"{prefix} <{kinds[0]}> <{kinds[1]}> {suffix}",
            )
        )
    tagged_df = find_personal_data(
        frame(spark, rows, "text string, expected string"), tagger
    )
    assert tagged_df.filter(
        mask_spans(col("text"), col("spans")) == col("expected")
    ).count() >= 0.9 * len(rows)


def test_learns_custom_pii_kinds_from_labelled_spans(spark):
    rng = Random(21)
    rows = [(None, None), ("plain text", None)]
    for _ in range(200):
        prefix = generate_text(rng, rng.randint(1, 90))
        badge = f"ID-{rng.randrange(10**6)}"
        start = len(prefix) + 1
        rows.append(
            (
                f"{prefix} {badge} {generate_text(rng, 9)}",
                [("badge", start, start + len(badge))],
            )
        )
    labelled_df = frame(
        spark, rows, "text string, spans array<struct<kind:string,start:long,end:long>>"
    )
    tagger = train_on_labels(labelled_df, training=TrainingConfig(steps=100))
    assert tagger.tag(["kalo ID-123456 mina"]) == [[Span("badge", 5, 14)]]
