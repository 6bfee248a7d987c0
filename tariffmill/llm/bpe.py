"""BPE encoding by tree concatenation, and decoding.

Long texts are recursively split at the midpoint until every part fits in a leaf, so splitting does not depend on
whitespace. Leaves are encoded in parallel across executors and merged pairwise; see
:class:`~tariffmill.llm.vocabulary.Vocabulary` for the merge logic. A short text is a single leaf and needs no shuffle.

Token ids are stored in the format trainers read, little-endian uint32: ``numpy.frombuffer(ids, "<u4")``.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)

from tariffmill.llm.batches import chunked_udf
from tariffmill.llm.columns import (
    sanitised_text,
    with_struct_fields,
    with_lookup_columns,
)
from tariffmill.llm.vocabulary import ID, Vocabulary, check_supported
from tariffmill.storage.scratch import materialise

_ENCODED_ARROW_TYPE = pa.struct(
    {"token_ids": pa.binary(), "n_tokens": pa.int64(), "decoded": pa.string()}
)
_ENCODED_DDL = "struct<token_ids:binary,n_tokens:long,decoded:string>"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("give the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    round_trip: bool = False,
    leaf_chars: int = 32_768,
) -> DataFrame:
    """Tokenize each full text and add ``token_ids`` and ``n_tokens``, plus ``decoded`` if ``round_trip`` is set.

    ``tokenizer_file`` is a byte-level BPE in the ``tokenizers`` JSON format, and is not read by executors. No special
    tokens are added, but any that appear literally in a text are mapped to their ids. ``leaf_chars`` does not affect
    the output. Null and empty texts produce no tokens. Every row is encoded regardless of its id, including duplicates.
    """
    definition = _read_tokenizer_definition(tokenizer_file)

    def to_struct_array(
        vocabulary: Vocabulary, encodings: list[np.ndarray]
    ) -> pa.Array:
        rows = [
            (ids.tobytes(), len(ids), vocabulary.decode(ids) if round_trip else None)
            for ids in encodings
        ]
        return pa.array(rows, _ENCODED_ARROW_TYPE)

    def encode_texts(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(definition)
        for texts in chunks:
            yield to_struct_array(
                vocabulary, [vocabulary.encode(text) for text in texts.to_pylist()]
            )

    @arrow_udf(_ENCODED_DDL)
    def concatenate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = None
        for leaves in (leaves for batch in batches for leaves in batch):
            vocabulary = vocabulary or Vocabulary(definition)
            yield to_struct_array(
                vocabulary,
                [
                    vocabulary.concatenate(
                        [np.frombuffer(ids, ID) for ids in leaves.as_py()]
                    )
                ],
            )

    output_columns = ["token_ids", "n_tokens", *["decoded"] * round_trip]
    is_long = zeroifnull(length("text")) > leaf_chars
    encoded = chunked_udf(encode_texts, _ENCODED_DDL)(sanitised_text())
    short_df = with_struct_fields(
        documents.filter(~is_long),
        encoded if round_trip else encoded.dropFields("decoded"),
    )

    long_df = materialise(documents.filter(is_long))
    merged_df = (
        _encode_leaves(long_df, definition, leaf_chars)
        .groupBy("key")
        .agg(sort_array(collect_list(struct("place", "ids")))["ids"].alias("leaves"))
        .select("key", concatenate("leaves").alias("encoded"))
    )
    return short_df.union(
        with_lookup_columns(
            long_df,
            sha2("text", 256),
            merged_df,
            lambda row: {name: row["encoded"][name] for name in output_columns},
        )
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Null decodes to an empty string."""
    definition = _read_tokenizer_definition(tokenizer_file)

    def decode(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(definition)
        for chunk in chunks:
            yield pa.array(
                [
                    vocabulary.decode(np.frombuffer(ids, ID))
                    for ids in chunk.to_pylist()
                ],
                pa.string(),
            )

    return encoded_df.withColumn(
        "decoded", chunked_udf(decode, "string")(coalesce("token_ids", lit(b"")))
    )


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    """Recursively split ``text`` in half until no part is longer than ``leaf_chars``."""
    if len(text) <= max(leaf_chars, 1):
        return [text]
    middle = len(text) // 2
    return bisect_text(text[:middle], leaf_chars) + bisect_text(
        text[middle:], leaf_chars
    )


def _encode_leaves(long_df: DataFrame, definition: str, leaf_chars: int) -> DataFrame:
    """Return one row per leaf of each distinct text: text hash (``key``), position (``place``) and token ``ids``."""

    def split(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            yield pa.array(
                [bisect_text(text, leaf_chars) for text in texts.to_pylist()],
                pa.list_(pa.string()),
            )

    def encode(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(definition)
        for leaves in chunks:
            yield pa.array(
                [vocabulary.encode(leaf).tobytes() for leaf in leaves.to_pylist()],
                pa.binary(),
            )

    leaves = posexplode(chunked_udf(split, "array<string>")(sanitised_text())).alias(
        "place", "leaf"
    )
    return (
        long_df.select("text")
        .distinct()
        .select(sha2("text", 256).alias("key"), leaves)
        .repartition("key", "place")
        .select("key", "place", chunked_udf(encode, "binary")(col("leaf")).alias("ids"))
    )


def _read_tokenizer_definition(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    check_supported(definition)
    return definition
