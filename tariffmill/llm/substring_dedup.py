"""Substring deduplication: remove word sequences that occur more than once in a corpus, using prefix doubling.

A window of words can repeat only if both its halves do. The first level checks every short window. Each later level
doubles the window length and checks only windows whose halves both repeat. A window's hash is computed from the hashes
of its halves, so the texts are not read again. The halves may overlap in the step that reaches the requested length.

There are about as many windows as words, too many to store one per row. Documents are therefore grouped into blocks,
and windows are packed into :mod:`~tariffmill.llm.parcels` to be shuffled between their block and their hash bucket.
Each block sends a given hash only once, which prevents bucket skew when a passage is very common. Windows are treated
as equal if their 64-bit hashes (``names``) match.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tariffmill.llm.batches import chunk_ranges_by_size, ragged_range
from tariffmill.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    sanitised_text,
    with_lookup_columns,
    split_words,
)
from tariffmill.llm.groups import get_shuffle_partitions
from tariffmill.llm.parcels import Windows, pack_windows, unpack_windows
from tariffmill.storage.scratch import materialise, release_shuffles

_MIN_WINDOW_WORDS = 8
_BLOCK_WORDS = 2**19
# A word takes at least two bytes, so a bucket holds at most two million windows, and typically a third of that.
_TEXT_BYTES_PER_BUCKET = 2**22

# In addition to its parcels, each block has one metadata row with its ``documents`` and their ``lengths`` in words.
# Negative buckets hold pass-through rows, which need no comparison with other blocks.
_PARCEL_SCHEMA = "bucket int, block long, starts binary, names binary"
_BLOCK_CONTENTS_SCHEMA = "documents array<struct<id:long,tag:long>>, lengths array<int>"


def remove_repeats(documents: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``min_words`` words that occurs more than once.

    All occurrences are removed, including repeats within one document. Adds ``n_words`` (the original word count),
    ``n_removed`` and ``removed_spans``, whose ``start`` and exclusive ``end`` are zero-based word offsets. Remaining
    words keep their trailing whitespace. Null, empty and short texts are unchanged. Matching ignores ids, so duplicate
    rows count as repeats of each other.
    """
    _, spans = next(_iter_doubling_levels(documents, min_words))
    empty_spans = array().cast(spans.schema["spans"].dataType)
    documents_with_spans = with_lookup_columns(
        documents,
        document_key(),
        spans,
        lambda lookup: {"removed_spans": coalesce(lookup["spans"], empty_spans)},
    )
    removed_spans = col("removed_spans")
    return documents_with_spans.withColumns(
        {
            "text": when(
                size(removed_spans) > 0, _remove_word_spans(col("text"), removed_spans)
            ).otherwise(col("text")),
            "n_words": size(split_words(sanitised_text())).cast("long"),
            "n_removed": aggregate(
                removed_spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
        }
    )


def with_longest_repeat(documents: DataFrame, min_words: int = 35) -> DataFrame:
    """Add ``repeat_words``: the largest length ``min_words * 2**k`` at which a window of the text repeats.

    The value is 0 if no such window repeats. Doubling continues until no repeated windows remain.
    """
    levels = (
        spans.select("key", lit(length).alias("words"))
        for length, spans in _iter_doubling_levels(documents, min_words)
    )
    longest_repeats = (
        reduce(DataFrame.union, levels)
        .groupBy("key")
        .agg(F.max("words").alias("words"))
    )
    return with_lookup_columns(
        documents,
        document_key(),
        longest_repeats,
        lambda lookup: {"repeat_words": coalesce(lookup["words"], lit(0))},
    )


def _iter_doubling_levels(
    documents: DataFrame, min_words: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the length and repeated spans at ``min_words`` and each doubling, ending with an empty level of any length."""
    if min_words < 1:
        raise ValueError("a window has one word at least")
    length = min_words
    while length >= 2 * _MIN_WINDOW_WORDS:
        length = (length + 1) // 2
    buckets = (
        documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _TEXT_BYTES_PER_BUCKET + 1

    # Sort so that a retried task produces the same blocks.
    hashed_documents = (
        documents.select(document_key().alias("key"), "text")
        .sortWithinPartitions("key.id", "key.tag")
        .select(
            "key",
            transform(split_words(sanitised_text()), lambda word: xxhash64(word)).alias(
                "words"
            ),
        )
    )
    first_level = _materialise_repeated_windows(
        hashed_documents.mapInArrow(
            partial(_build_initial_windows, length, buckets),
            f"{_PARCEL_SCHEMA}, {_BLOCK_CONTENTS_SCHEMA}",
        ),
        buckets,
    )
    block_metadata = first_level.filter(col("documents").isNotNull()).select(
        "block", "documents", "lengths"
    )
    repeated_windows = first_level.filter(col("starts").isNotNull()).select(
        "block", "starts", "names"
    )
    while not repeated_windows.isEmpty():
        release_shuffles(documents.sparkSession)
        if length >= min_words:
            yield length, _find_covered_spans(repeated_windows, block_metadata, length)
        step = length if length >= min_words else min(length, min_words - length)
        repeated_windows = _materialise_repeated_windows(
            _apply_per_block(
                repeated_windows,
                partial(_extend_windows, step, buckets),
                _PARCEL_SCHEMA,
            ),
            buckets,
        )
        length += step
    yield length, _find_covered_spans(repeated_windows, block_metadata, length)


def _build_initial_windows(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        batch_doc_lengths = pc.list_value_length(batch["words"]).to_numpy()
        for first, stop in chunk_ranges_by_size(batch_doc_lengths, _BLOCK_WORDS):
            doc_lengths = batch_doc_lengths[first:stop]
            word_hashes = (
                pc.list_flatten(batch["words"][first:stop]).to_numpy().view(np.uint64)
            )
            shifted_hashes = (
                word_hashes[offset : max(len(word_hashes) - length + 1, 0) + offset]
                for offset in range(length)
            )
            window_counts = np.maximum(doc_lengths - length + 1, 0)
            starts = np.repeat(
                np.cumsum(doc_lengths) - doc_lengths, window_counts
            ) + ragged_range(window_counts)
            # Pad each document with one unused position so that longer windows cannot cross document boundaries.
            padded_starts = starts + np.repeat(
                np.arange(len(doc_lengths)), window_counts
            )
            parcels = _partition_windows(
                Windows(
                    np.full(len(starts), block),
                    padded_starts,
                    reduce(_combine_hashes, shifted_hashes)[starts],
                ),
                buckets,
            )

            block_metadata = {
                "bucket": pa.array([~(block % buckets)], pa.int32()),
                "block": [block],
                "documents": pa.ListArray.from_arrays(
                    [0, len(doc_lengths)], batch["key"][first:stop]
                ),
                "lengths": [doc_lengths],
            }
            yield from pa.concat_tables(
                [parcels, pa.table(block_metadata)], promote_options="default"
            ).to_batches()
            block += 1


def _extend_windows(step: int, buckets: int, parcels: pa.Table) -> pa.Table:
    """Build a block's next-level windows by combining pairs of repeated windows that start ``step`` words apart."""
    repeated_windows = unpack_windows(parcels)
    blocks, starts, hashes = repeated_windows.take(
        np.unique(repeated_windows.starts, return_index=True)[1]
    )
    right_indices = np.minimum(np.searchsorted(starts, starts + step), len(starts) - 1)
    return _partition_windows(
        Windows(blocks, starts, _combine_hashes(hashes, hashes[right_indices])).take(
            starts[right_indices] == starts + step
        ),
        buckets,
    )


def _partition_windows(windows: Windows, buckets: int) -> pa.Table:
    """Route one window per distinct hash to its bucket. Duplicates within the block are known repeats and pass through."""
    is_representative = ~_is_duplicated(windows.names)
    duplicate_indices = np.flatnonzero(~is_representative)
    is_representative[
        duplicate_indices[
            np.unique(windows.names[duplicate_indices], return_index=True)[1]
        ]
    ] = True
    local_repeats = windows.take(duplicate_indices)
    representative_indices = np.flatnonzero(is_representative)

    bucket_ids = (windows.names[representative_indices] % np.uint64(buckets)).astype(
        np.min_scalar_type(-buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    pass_through = pack_windows(local_repeats, ~(local_repeats.blocks % buckets))
    candidates = pack_windows(
        windows.take(representative_indices[order]), bucket_ids[order]
    )
    return pa.concat_tables([pass_through, candidates])


def _materialise_repeated_windows(parcels: DataFrame, buckets: int) -> DataFrame:
    """Materialise ``parcels`` without unique windows. Buckets are similar in size, so they are assigned round-robin."""
    repartitioned = parcels.repartitionById(
        min(buckets, get_shuffle_partitions(parcels)), "bucket"
    )
    return materialise(
        repartitioned.groupBy("bucket").applyInArrow(
            _filter_repeated_windows, parcels.schema
        )
    )


def _filter_repeated_windows(parcels: pa.Table) -> pa.Table:
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    windows = unpack_windows(parcels)
    repeated = windows.take(_is_duplicated(windows.names))
    return pa.concat_tables(
        [parcels[:0], pack_windows(repeated, np.zeros_like(repeated.starts))],
        promote_options="default",
    )


def _find_covered_spans(
    repeated_windows: DataFrame, block_metadata: DataFrame, length: int
) -> DataFrame:
    """Return the word ``spans`` covered by repeated windows of ``length`` words for each document ``key``."""
    rows = repeated_windows.select("block", "starts").unionByName(
        block_metadata, allowMissingColumns=True
    )
    spans = _apply_per_block(
        rows,
        partial(_merge_windows_into_spans, length),
        "key struct<id:long,tag:long>, start long, end long",
    )
    return spans.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )


def _merge_windows_into_spans(length: int, block: pa.Table) -> pa.Table:
    block_metadata = block.filter(block["documents"].is_valid())
    padded_lengths = block_metadata["lengths"][0].values.to_numpy().astype(np.int64) + 1
    doc_offsets = np.cumsum(padded_lengths) - padded_lengths
    starts = np.sort(unpack_windows(block.filter(block["starts"].is_valid())).starts)
    is_span_start = np.diff(starts, prepend=-length - 1) > length
    span_starts = starts[is_span_start]
    last_window_starts = starts[np.roll(is_span_start, -1)]
    doc_indices = np.searchsorted(doc_offsets, span_starts, side="right") - 1
    keys = block_metadata["documents"][0].values.take(doc_indices)
    return pa.table(
        {
            "key": keys,
            "start": span_starts - doc_offsets[doc_indices],
            "end": last_window_starts + length - doc_offsets[doc_indices],
        }
    )


def _apply_per_block(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return rows.groupBy("block").applyInArrow(lambda block: func(block), schema)


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], size(words)),
            lambda start, end: F.slice(
                words, (start + 1).cast("int"), (end - start).cast("int")
            ),
        )
        return array_join(flatten(gaps), "")

    # Bind the words to a lambda variable so that the text is split once rather than once per gap.
    return transform(
        array(regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)),
        join_remaining_words,
    )[0]


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise, using the SplitMix64 multipliers."""
    mixed = first * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _is_duplicated(names: np.ndarray) -> np.ndarray:
    order = np.argsort(names)
    equals_next = np.diff(names[order]) == 0
    is_duplicate = np.zeros(len(names), bool)
    is_duplicate[order[:-1][equals_next]] = is_duplicate[order[1:][equals_next]] = True
    return is_duplicate
