"""Varint (LEB128) encoding of non-negative integers. Most n-gram counts shuffle as one byte instead of eight."""

import numpy as np
import pyarrow as pa

from shoptrail.llm import ragged


def encode(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.BinaryArray:
    """Encode each list delimited by ``bounds`` as one binary value. By default, ``values`` is a single list."""
    values = values.astype(np.int64)
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    offsets = ragged.sizes_to_bounds(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values.compress(has_more) >> 7
        positions = positions.compress(has_more) + 1
    return ragged.binary_array(data, offsets[[0, -1] if bounds is None else bounds])


def decode(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all binary values into one flat integer array."""
    data, _ = ragged.flatten_bytes(
        encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    )
    starts = np.flatnonzero(np.r_[True, data < 0x80])[:-1]
    values = (data[starts] & 0x7F).astype(np.int64)
    pending = np.flatnonzero(data[starts] > 0x7F)
    bytes_read = 1
    while len(pending):
        next_bytes = data[starts[pending] + bytes_read]
        values[pending] |= (next_bytes & 0x7F).astype(np.int64) << 7 * bytes_read
        pending = pending.compress(next_bytes > 0x7F)
        bytes_read = bytes_read + 1
    return values
