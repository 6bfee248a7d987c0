"""Pack many hashed windows into each row, for shuffles that would otherwise need one row per word of the corpus.

A packed row holds the windows of one block and bucket: their hashes, and their start positions as delta-encoded
varints. Packing and unpacking are vectorised, with no per-row Python overhead, so a row may hold just one window.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tariffmill.llm.batches import ragged_range


class Windows(NamedTuple):
    """Parallel arrays of each window's block, starting word position in that block, and content hash (``names``)."""

    blocks: np.ndarray
    starts: np.ndarray
    names: np.ndarray

    def take(self, selection: np.ndarray) -> "Windows":
        return Windows(*(column[selection] for column in self))


def pack_windows(windows: Windows, buckets: np.ndarray) -> pa.Table:
    """Pack each run of ``windows`` with the same block and bucket and non-decreasing starts into one row."""
    deltas = np.diff(windows.starts, prepend=0)
    is_run_start = (
        (np.diff(windows.blocks, prepend=-1) != 0)
        | (np.diff(buckets, prepend=0) != 0)
        | (deltas < 0)
    )
    run_starts = np.flatnonzero(is_run_start)
    deltas[run_starts] = windows.starts[run_starts]

    # Varint encoding: seven bits per byte, least significant first. The high bit marks the last byte of a delta.
    byte_counts = sum(
        (
            deltas >> bits != 0
            for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7)
        ),
        np.ones_like(deltas),
    )
    byte_offsets = np.concatenate([[0], np.cumsum(byte_counts)])
    encoded = (np.repeat(deltas, byte_counts) >> 7 * ragged_range(byte_counts)).astype(
        np.uint8
    ) & 0x7F
    encoded[byte_offsets[1:] - 1] |= 0x80

    run_bounds = np.append(run_starts, len(deltas))
    return pa.table(
        {
            "bucket": buckets[run_starts].astype(np.int32),
            "block": windows.blocks[run_starts],
            "starts": _to_binary_array(encoded, byte_offsets[run_bounds]),
            "names": _to_binary_array(
                windows.names, run_bounds * windows.names.itemsize
            ),
        }
    )


def unpack_windows(packed: pa.Table) -> Windows:
    """Decode all windows in ``packed``. Hashes default to zero if the ``names`` column was dropped."""
    encoded = _concat_binary(packed["starts"])
    varint_ends = np.flatnonzero(encoded & 0x80) + 1
    byte_counts = np.diff(varint_ends, prepend=0)
    prefix_sums = np.cumsum(
        (encoded & 0x7F).astype(np.int64) << 7 * ragged_range(byte_counts)
    )[varint_ends - 1]

    run_ends = np.searchsorted(
        varint_ends,
        np.cumsum(pc.binary_length(packed["starts"]).to_numpy()),
        side="right",
    )
    run_lengths = np.diff(run_ends, prepend=0)
    starts = prefix_sums - np.repeat(
        np.append(0, prefix_sums)[run_ends - run_lengths], run_lengths
    )
    hashes = (
        _concat_binary(packed["names"]).view(np.uint64)
        if "names" in packed.column_names
        else np.zeros_like(starts)
    )
    return Windows(np.repeat(packed["block"].to_numpy(), run_lengths), starts, hashes)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_binary(column: pa.ChunkedArray) -> np.ndarray:
    list_array = pa.ListArray.from_arrays(
        [0, len(column)], column.cast(pa.binary()).combine_chunks()
    )
    return np.frombuffer(pc.binary_join(list_array, b"")[0].as_py(), np.uint8)
