"""NumPy and Arrow helpers for executor-side code.

A ragged array is a flat array of values with ``offsets``: row i is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_rows])
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), nonempty_sums.dtype)
    sums[nonempty_rows] = nonempty_sums
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices covering ``weights``, each totalling at most ``max_weight``.

    An element that exceeds ``max_weight`` gets its own slice.
    """
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array as one binary value per row, which Spark treats as opaque bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Encode a matrix as one binary value per row."""
    return pack_ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_ragged(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into the values and offsets of a ragged array."""
    dtype = np.dtype(dtype)
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data_buffer = column.buffers()
    is_large_type = column.type in (pa.large_binary(), pa.large_string())
    byte_offsets = np.frombuffer(
        byte_offsets,
        np.int64 if is_large_type else np.int32,
        column.offset + len(column) + 1,
    )
    byte_offsets = byte_offsets[column.offset :].astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // dtype.itemsize


def unpack_rows(column: pa.Array, dtype) -> np.ndarray:
    """Decode a binary column into a matrix. The column must have at least one row."""
    return unpack_ragged(column, dtype)[0].reshape(len(column), -1)


def column_to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, processing it in 8-byte blocks."""
    data, offsets = unpack_ragged(strings, np.uint8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.diff(offsets)
    hashes = mix64(blocks[offsets[:-1]] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

    long_rows = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_rows] - 1) // 8
    block_rows = np.repeat(long_rows, tail_counts)
    block_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[offsets[block_rows] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[block_rows] - block_offsets, 8)]
    )
    hashes[long_rows] += row_sums(
        mix64(tail_blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts),
    )
    return mix64(hashes)


def fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-independent fingerprint of each row's hashes, as two 64-bit integers."""
    return np.column_stack(
        [row_sums(hashes, offsets), row_sums(mix64(hashes), offsets)]
    )
