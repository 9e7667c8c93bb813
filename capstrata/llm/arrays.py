"""NumPy helpers for hashing and for ragged arrays (variable-length rows stored contiguously)."""

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(columns, n_rows: int) -> np.ndarray:
    """Combine equal-length hash ``columns`` into one hash per row. Column order and count affect the result."""
    combined = np.full(n_rows, len(columns), np.uint64)
    for column in columns:
        combined *= _GOLDEN_GAMMA
        combined += column
    return splitmix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(offsets) - 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), values)


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a ``data`` buffer and its ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if not len(strings):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and each string's length in code points."""
    data, offsets = flatten_bytes(strings)
    lengths = row_sums(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, offsets)
    return np.frombuffer(data.decode().encode("utf-32-le"), "<u4"), lengths
