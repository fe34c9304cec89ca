"""Elias-Fano encoding of sorted integers, with vectorized random access and successor search.

For n values below u, the low log2(u / n) bits are bit-packed and the high bits are unary-coded,
which takes less than log2(u / n) + 3 bits per value.
"""

from functools import cached_property

import numpy as np

from trimestra.llm.blocks import sizes_to_offsets

_WORD_DTYPE = np.dtype("<u8")
_HEADER_BYTES = 2 * _WORD_DTYPE.itemsize
# A value's low bits must fit in a single 8-byte read starting at the byte where they begin.
_MAX_LOW_BITS = 56


def _low_bits_nbytes(count: int, low_bits: int) -> int:
    return _WORD_DTYPE.itemsize * (count * low_bits // 64 + 2)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers."""
    count = len(values)
    max_value = int(values[-1]) if len(values) else 0
    low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    lows = (values & (1 << low_bits) - 1).astype(np.uint64)
    bit_offsets = np.arange(count) * low_bits
    word_idx = bit_offsets >> 6
    shifts = (bit_offsets & 63).astype(np.uint64)
    words = np.zeros(
        _low_bits_nbytes(count, low_bits) // _WORD_DTYPE.itemsize, _WORD_DTYPE
    )
    np.add.at(words, word_idx, lows << shifts)
    np.add.at(words, word_idx + 1, lows >> 1 >> 63 - shifts)
    unary = np.zeros((max_value >> low_bits) + count, bool)
    unary[(values >> low_bits) + np.arange(count)] = True
    header = np.array([count, low_bits], _WORD_DTYPE)
    return b"".join(part.tobytes() for part in (header, words, np.packbits(unary)))


class EliasFano:
    """An encoded sequence. Low bits are read in place; the unary high bits are indexed lazily."""

    def __init__(self, encoded: np.ndarray):
        self._count, self._low_bits = encoded[:_HEADER_BYTES].view(_WORD_DTYPE).tolist()
        low_bytes = _low_bits_nbytes(self._count, self._low_bits)
        self._word_at_byte = np.ndarray(
            low_bytes - 7, _WORD_DTYPE, encoded, _HEADER_BYTES, strides=1
        )
        self._unary = encoded[_HEADER_BYTES + low_bytes :]

    def __len__(self) -> int:
        return self._count

    @cached_property
    def _highs(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._unary).view(bool)) - np.arange(
            self._count
        )

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """Start offset of each high-bits bucket, including one trailing empty bucket."""
        return np.append(sizes_to_offsets(np.bincount(self._highs)), self._count)

    def _lows(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._low_bits
        words = self._word_at_byte[bit_offsets >> 3].view(np.int64)
        return words >> (bit_offsets & 7) & (1 << self._low_bits) - 1

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self._highs[places] << self._low_bits | self._lows(places)

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the length if there is none."""
        bucket = np.minimum(targets >> self._low_bits, len(self._bucket_starts) - 2)
        indices = self._bucket_starts[bucket]
        stop = self._bucket_starts[bucket + 1]
        active = np.flatnonzero(indices < stop)
        start, stop = indices[active], stop[active]
        lows = targets[active] & (1 << self._low_bits) - 1
        while len(active):
            mid = start + stop >> 1
            is_below = self._lows(mid) < lows
            start += is_below * (mid + 1 - start)
            stop = mid + is_below * (stop - mid)
            indices[active] = start
            pending = np.flatnonzero(start < stop)
            active = active[pending]
            start = start[pending]
            stop = stop[pending]
            lows = lows[pending]
        return indices
