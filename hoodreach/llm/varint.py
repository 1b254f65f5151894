"""Vectorized varint encoding (LEB128, seven bits per byte) for arrays of small non-negative integers."""

import numpy as np
import pyarrow as pa

from hoodreach.llm.words import lengths_to_offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the slices of ``data`` between ``offsets`` as an Arrow binary array, without copying."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def concat_binary_values(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate all binary values into one byte array."""
    rows = pa.chunked_array(rows).combine_chunks().cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    bounds = np.frombuffer(offsets, np.int64)[[rows.offset, rows.offset + len(rows)]]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[1]]


def encode(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode each slice of ``values`` between ``offsets`` (by default, the whole array) as one binary value."""
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    starts = lengths_to_offsets(widths)
    data = np.empty(starts[-1], np.uint8)
    byte_idx = starts[:-1]
    remaining = values
    while byte_idx.size:
        continuation_idx = np.flatnonzero(remaining > 0x7F)
        data[byte_idx] = remaining.astype(np.uint8)
        data[byte_idx[continuation_idx]] |= 0x80
        byte_idx = byte_idx[continuation_idx] + 1
        remaining = remaining[continuation_idx] >> 7
    return to_binary_array(data, starts[[0, -1] if offsets is None else offsets])


def decode(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all binary values into one flat integer array."""
    data = concat_binary_values(rows)
    byte_idx = np.flatnonzero(data < 0x80)
    values = data[byte_idx].astype(np.int64)
    pending = np.arange(len(byte_idx))
    while (continuation_idx := np.flatnonzero(data[byte_idx - 1] >= 0x80)).size:
        byte_idx = byte_idx[continuation_idx] - 1
        pending = pending[continuation_idx]
        values[pending] = values[pending] << 7 | data[byte_idx] & 0x7F
    return values
