"""Train the tagger on a bounded sample, and find or mask personal data in every text of a corpus."""

import re
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tariffmill.llm.batches import chunked_udf
from tariffmill.llm.columns import sanitised_text
from tariffmill.llm.pii.examples import generate_synthetic_text, generate_weak_example
from tariffmill.llm.pii.patterns import (
    PII_KINDS,
    Span,
    find_pattern_spans,
    extract_plausible_spans,
)
from tariffmill.llm.pii.tagger import Tagger, TrainingConfig, fit_tagger
from tariffmill.llm.sampling import uniform_hash, bottom_k_sample

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_base": pa.bool_(),
        }
    )
)
_INVENTED_TEXTS, _INVENTED_WORDS = 300, 80
_UNCOVERED_RUN_PATTERN = re.compile(b"\0+")


def train_on_labels(
    labelled: DataFrame,
    sample_rows: int = 4000,
    sample_chars: int = 500,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on ``text`` and its ``spans``, each with an arbitrary ``kind``, ``start`` and exclusive ``end``.

    Samples at most ``sample_rows`` excerpts of ``sample_chars`` characters by hash. The candidates are one excerpt
    around each span and one from each text with no spans.
    """
    excerpt_start = greatest(col("focus.start") - sample_chars // 2, lit(0)).cast("int")
    exploded = labelled.dropna(subset="text").select(
        "text", "spans", explode_outer("spans").alias("focus")
    )
    excerpts = exploded.select(
        substring("text", excerpt_start + 1, sample_chars).alias("excerpt"),
        excerpt_start,
        F.filter(
            "spans",
            lambda span: (span.end > excerpt_start)
            & (span.start < excerpt_start + sample_chars),
        ),
    )
    examples = [
        (
            text,
            [
                Span(
                    span.kind,
                    max(span.start - offset, 0),
                    min(span.end - offset, len(text)),
                )
                for span in spans or ()
            ],
        )
        for text, offset, spans in bottom_k_sample(
            excerpts, uniform_hash("excerpt"), sample_rows, exploded.count()
        ).collect()
    ]
    return fit_tagger(examples, training)


def train_on_patterns(
    documents: DataFrame,
    sample_rows: int = 1500,
    sample_chars: int = 500,
    training: TrainingConfig = TrainingConfig(),
) -> Tagger:
    """Train a tagger on ``sample_chars`` characters each of at most ``sample_rows`` unlabelled texts, sampled by hash.

    Weak labels come from :mod:`~tariffmill.llm.pii.examples`. Synthetic text is added, so even an empty corpus works.
    """
    excerpt_start = pmod(
        xxhash64("text"), greatest(length("text") - sample_chars, lit(1))
    ).cast("int")
    excerpt = substring("text", excerpt_start + 1, sample_chars).alias("excerpt")
    excerpts = documents.filter(col("text") != "").select(
        excerpt, uniform_hash("doc_id", "text").alias("chance")
    )
    sample = bottom_k_sample(
        excerpts, col("chance"), sample_rows, documents.count()
    ).collect()
    rng = Random(training.seed)
    texts = sorted({row.excerpt for row in sample})
    texts += [
        generate_synthetic_text(_INVENTED_WORDS, rng) for _ in range(_INVENTED_TEXTS)
    ]
    return fit_tagger([generate_weak_example(text, rng) for text in texts], training)


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the ``spans`` of personal data in each whole text: ``kind``, ``start``, exclusive ``end`` and ``is_base``.

    Base spans are those of the patterns, and all of them stay. The tagger adds what it marks outside of these, if that
    passes the check of its kind or is several values in a row that do. Spans are ordered by start and then by kind.
    A null or empty text has none. Each row is judged by its text alone, so ids may be null or repeated.
    """

    def detect_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_detect_spans(texts.to_pylist(), tagger), _SPANS_ARROW_TYPE)

    detect_udf = chunked_udf(
        detect_batches,
        "array<struct<kind:string,start:long,end:long,is_base:boolean>>",
        2**22,
    )
    return documents.withColumn("spans", detect_udf(sanitised_text()))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with its kind, as in ``<email>``. Nulls are preserved."""

    @arrow_udf("string")
    def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_text(row_text.as_py(), row_spans or [])
                for row_text, row_spans in zip(texts, span_lists.to_pylist())
            ],
            pa.string(),
        )

    return mask(text, spans)


def _detect_spans(
    texts: Sequence[str], tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    results = []
    for text, predicted_spans in zip(texts, tagger.tag(texts)):
        spans = [(*span, True) for span in find_pattern_spans(text)]
        if predicted_spans:
            is_covered = bytearray(len(text))
            for _, start, end, _ in spans:
                is_covered[start:end] = b"\1" * (end - start)
            for kind, start, end in predicted_spans:
                for uncovered in _UNCOVERED_RUN_PATTERN.finditer(
                    is_covered, start, end
                ):
                    spans += [
                        (*span, False)
                        for span in extract_plausible_spans(
                            text, Span(kind, *uncovered.span())
                        )
                    ]
        results.append(
            sorted(
                spans,
                key=lambda span: (span[1], PII_KINDS.index(span[0]) if span[3] else 0),
            )
        )
    return results


def _mask_text(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join(segments) + text[cursor:]
