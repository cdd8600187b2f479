"""Helpers for ragged arrays: variable-length lists stored contiguously in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths)))


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order. ``np.unique`` hashes them first, which is many times slower."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def to_binary_array(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """Return a zero-copy binary array of the bytes of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def joined(
    values: pa.BinaryArray | pa.StringArray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the ``values`` between consecutive ``offsets`` without copying their data."""
    _, byte_offsets, data = values.buffers()
    return to_binary_array(
        data, np.frombuffer(byte_offsets, np.int32)[values.offset + offsets]
    )
