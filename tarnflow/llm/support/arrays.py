"""Utilities for ragged arrays: variable-length segments stored in one flat array."""

import numpy as np
import pyarrow as pa

_LOW_32_MASK = np.uint64(2**32 - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 if it is empty. Unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def gathered(
    values: np.ndarray,
    offsets: np.ndarray,
    indices: np.ndarray,
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the segments at ``indices``; return the values and each group's total length."""
    lengths = np.diff(offsets)[indices]
    return values[concat_ranges(offsets[indices], lengths)], segment_sums(
        lengths, group_offsets
    )


def dictionary_encode_slices(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Slice bytes at ``offsets``; return the distinct slices and each slice's dictionary index."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    slices = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return slices.dictionary, slices.indices.to_numpy()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's argmin by the upper 32 hash bits, breaking ties leftmost."""
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_32_MASK).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Return the rows of a matrix as an Arrow list array."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Return the rows of a matrix as an Arrow binary array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )
    return rows.cast(pa.binary())


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
