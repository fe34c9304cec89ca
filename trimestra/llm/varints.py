"""Varint encoding (seven bits per byte) of non-negative integers, to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from trimestra.llm import blocks


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of ``values`` between consecutive ``offsets`` as one binary value."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    byte_offsets = blocks.sizes_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return blocks.to_binary_array(data, byte_offsets[offsets])


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original values and offsets."""
    data = blocks.concat_bytes(packed)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    # Index -1 wraps around to the last byte, which is safe: its continuation bit is never set.
    pending = np.flatnonzero(data[end_positions - 1] > 127)
    positions = end_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, end_positions.searchsorted(
        blocks.sizes_to_offsets(blocks.value_lengths(packed))
    )
