"""Utilities for passing Arrow data to NumPy code in size-bounded chunks."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2**20


def chunk_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose ``sizes`` total at most ``max_size``. A larger item gets its own range."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
            start + 1,
        )
        yield start, stop
        start = stop


def nondeterministic_arrow_udf(
    func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF evaluated once per row. Spark would re-run a deterministic UDF in a filter on its result."""
    return arrow_udf(func, return_type).asNondeterministic()


def chunked_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create a UDF that passes a non-null string or binary column to ``func`` in chunks of about ``chunk_bytes``.

    ``func`` is called once per non-empty task, so it can do any expensive setup before iterating over the chunks.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            batch[start:stop]
            for batch in batches
            for start, stop in chunk_ranges_by_size(
                pc.binary_length(batch).to_numpy(), chunk_bytes
            )
        )
        if (first_chunk := next(chunks, None)) is not None:
            yield from func(chain([first_chunk], chunks))

    return nondeterministic_arrow_udf(process_batches, return_type)


def ragged_range(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. count - 1`` for each value in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width`` (default: the longest vector's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    max_length = int(lengths.max(initial=0))
    width = max_length if width is None else width
    if max_length == width and len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[ragged_range(lengths) < width]
    return matrix
