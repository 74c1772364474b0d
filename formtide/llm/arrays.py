"""NumPy and Arrow helpers for ragged arrays, stored as flat values and range offsets."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element within its range."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_by_range(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each range of ``values`` with a 64-bit accumulator. Empty ranges sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[:-1] < offsets[1:]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def dictionary_encode(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` and return their zero-based indices."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 1 / (1 + np.exp(-np.maximum(logits, -80)))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View ranges of any flat array as an Arrow binary array."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """View ranges of a flat array as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_buffers(column: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of a column, which must have no nulls."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
