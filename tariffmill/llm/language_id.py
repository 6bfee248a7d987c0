"""Identify languages by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled as a suffix automaton over a sample of labelled text. A document is greedily parsed into the
longest phrases found in that sample. Each phrase costs the bits needed to encode a pointer to it, which compensates
for differences in sample size. The predicted language is the one with the lowest total cost.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    row_number,
    struct,
    substring,
    when,
)

from tariffmill.llm.batches import chunked_udf
from tariffmill.llm.columns import (
    unique_column_name,
    sanitised_text,
    with_struct_fields,
)
from tariffmill.llm.sampling import oversampling_fraction, uniform_hash
from tariffmill.llm.suffix_automaton import SuffixAutomaton
from tariffmill.operators.lookups import create_local_lookup
from tariffmill.schemas import DOUBLE, TEXT, build_schema

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
MAX_SAMPLE_DOCUMENTS = 20_000

# Each text is parsed in full, split into lanes of this many bytes for vectorisation. Each lane starts a new phrase.
_LANE_BYTES = 512
_LANES_PER_BATCH = 16_384
# Cost in bits of a phrase in addition to its pointer, and of a byte that is missing from a language's sample.
_LENGTH_BITS, _UNKNOWN_BYTE_BITS = 4, 24
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


class LanguageModel:
    """Language classifier with one suffix automaton per language, built from text ``samples``."""

    def __init__(self, samples: Mapping[str, Sequence[str]]):
        self.languages = sorted(samples)
        self._automata = [
            SuffixAutomaton(b"".join(map(_normalise, samples[lang])))
            for lang in self.languages
        ]

    def _costs(self, normalised: Sequence[bytes]) -> np.ndarray:
        """Return the encoding cost in bits of each text in each language."""
        lane_counts = [-(-len(text) // _LANE_BYTES) for text in normalised]
        padded = b"".join(
            text.ljust(count * _LANE_BYTES, b"\0")
            for text, count in zip(normalised, lane_counts)
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES)
        lane_to_text = np.repeat(np.arange(len(normalised)), lane_counts)

        phrase_counts = np.zeros((len(normalised), len(self.languages)))
        for start in range(0, len(lanes), _LANES_PER_BATCH):
            batch = slice(start, start + _LANES_PER_BATCH)
            columns = lanes[batch].T.copy()
            for counts, automaton in zip(phrase_counts.T, self._automata):
                phrases_per_lane = (
                    automaton.phrase_starts(columns) & (columns != 0)
                ).sum(axis=0, dtype=np.int16)
                counts += np.bincount(
                    lane_to_text[batch], phrases_per_lane, len(normalised)
                )

        unknown_counts = np.array(
            [
                [
                    len(text.translate(None, automaton.alphabet))
                    for automaton in self._automata
                ]
                for text in normalised
            ]
        )
        pointer_bits = [
            log2(automaton.size) + _LENGTH_BITS for automaton in self._automata
        ]
        return (
            phrase_counts - unknown_counts
        ) * pointer_bits + unknown_counts * _UNKNOWN_BYTE_BITS

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's lowest-cost language, with ties broken by name, and a confidence score.

        The score is the fraction of bits saved over the runner-up language or the raw bytes, whichever costs less. It
        is 0 if two languages fit equally well or none fits. If the model has no languages, every text is undetermined.
        """
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        normalised = [_normalise(text) for text in texts]
        costs = self._costs(normalised)
        next_best = np.sort(
            np.column_stack([costs, [8 * len(text) for text in normalised]]), axis=1
        )[:, 1]
        return [self.languages[index] for index in costs.argmin(axis=1)], 1 - costs.min(
            axis=1
        ) / next_best


def train_language_model(
    labelled_df: DataFrame, sample_documents: int = 200, sample_chars: int = 400
) -> LanguageModel:
    """Train on the middle ``sample_chars`` characters of up to ``sample_documents`` hash-sampled texts per ``lang``.

    The sample is capped at ``MAX_SAMPLE_DOCUMENTS`` across all languages to bound the model size. Rows with no label or
    no letters are skipped. Raises ``ValueError`` above ``MAX_LANGUAGES`` distinct labels, too many to be languages.
    """
    labelled_df = labelled_df.select(
        "doc_id", "text", col("lang").cast("string")
    ).dropna(subset="lang")
    label_counts = labelled_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} different labels")
    sample_documents = min(
        sample_documents, MAX_SAMPLE_DOCUMENTS // max(len(label_counts), 1)
    )
    fractions = [
        (lang, oversampling_fraction(sample_documents, count))
        for lang, count in label_counts
    ]

    excerpt_start = (
        greatest(((length("text") - sample_chars) / 2).cast("int"), lit(0)) + 1
    )
    sample_df = (
        labelled_df.join(
            create_local_lookup(
                labelled_df.sparkSession,
                fractions,
                build_schema(lang=TEXT, share=DOUBLE),
            ),
            "lang",
        )
        .withColumn("chance", uniform_hash("text", "doc_id"))
        .filter((col("chance") <= col("share")) & _has_letter())
        .select(
            "lang",
            "chance",
            substring(sanitised_text(), excerpt_start, sample_chars).alias("excerpt"),
        )
        .withColumn(
            "drawn",
            row_number().over(Window.partitionBy("lang").orderBy("chance", "excerpt")),
        )
        .filter(col("drawn") <= sample_documents)
    )
    samples = defaultdict(set)
    for row in sample_df.collect():
        samples[row.lang].add(row.excerpt)
    return LanguageModel(
        {language: sorted(excerpts) for language, excerpts in samples.items()}
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` between 0 and 1; see :meth:`LanguageModel.predict`.

    Both depend only on the text, so ids may be null or duplicated. Texts that are null or contain no letters are
    labelled ``und`` with a score of 0.
    """
    return with_struct_fields(documents, _predict_language(model))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.02
) -> DataFrame:
    """Drop rows whose text contains no letters or whose language score is below ``min_score``.

    A model with no languages cannot score texts, so every text that contains a letter is kept.
    """
    eligible_df = documents.filter(_has_letter())
    if not model.languages:
        return eligible_df
    score_column = unique_column_name(documents, "score")
    return (
        eligible_df.withColumn(score_column, _predict_language(model)["score"])
        .filter(col(score_column) >= min_score)
        .drop(score_column)
    )


def _predict_language(model: LanguageModel) -> Column:
    def predict(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            yield pa.StructArray.from_arrays(
                model.predict(texts.to_pylist()), ["lang_pred", "score"]
            )

    predict_udf = chunked_udf(
        predict,
        "struct<lang_pred:string,score:double>",
        _LANES_PER_BATCH * _LANE_BYTES // 2,
    )
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return when(_has_letter(), predict_udf(sanitised_text())).otherwise(undetermined)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _normalise(text: str) -> bytes:
    """Return the lowercased words as UTF-8, each followed by a space, with ASCII digits and punctuation removed."""
    return (
        b" ".join(text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()) + b" "
    )
