"""Elias-Fano coding of ascending integers.

Each value's low bits are packed side by side; the high bits become the places
of ones in a bit vector. n values up to u take about 2 + log2(u / n) bits each,
and any value can be read on its own with the place of the i-th one.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 512
_HEAD = struct.Struct("<qqqB7x")


def encode(values: np.ndarray) -> bytes:
    """Code ascending integers of any sign."""
    values = np.asarray(values, np.int64)
    first = int(values[0]) if len(values) else 0
    rest = (values - first).astype(np.uint64)
    top = int(rest[-1]) if len(rest) else 0
    low = max(0, (top // max(len(rest), 1)).bit_length() - 1)
    ones = (rest >> np.uint64(low)).astype(np.int64) + np.arange(len(rest))
    high = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, bool)
    high[ones] = True
    bits = (rest[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    return b"".join([_HEAD.pack(len(values), first, len(high), low), ones[::SAMPLE].astype("<i8").tobytes(),
                     np.packbits(high, bitorder="little").tobytes(), np.packbits(bits, bitorder="little").tobytes()])


class EliasFano:
    """Read coded integers from a buffer, one by one or all at once."""

    def __init__(self, data: bytes | memoryview, at: int = 0):
        self.size, self.first, self.high_bits, self.low_bits = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        samples = -(-self.size // SAMPLE)
        self.samples = np.frombuffer(data, "<i8", samples, at)
        at += 8 * samples
        self.high = np.frombuffer(data, np.uint8, -(-self.high_bits // 8), at)
        at += len(self.high)
        self.low = np.frombuffer(data, np.uint8, -(-self.size * self.low_bits // 8), at)
        self.end = at + len(self.low)

    def __len__(self) -> int:
        return self.size

    def _value(self, i: np.ndarray, one: np.ndarray) -> np.ndarray:
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self.low[at >> 3] >> (at & 7) & 1).astype(np.int64)
        return self.first + (one - i << self.low_bits) + (bits << np.arange(self.low_bits)).sum(1)

    def __getitem__(self, i: int) -> int:
        """The i-th value, from the sampled place of a one before it."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, start >> 3
        ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little"))
        ones = ones[ones >= (start & 7)]
        while len(ones) <= left:
            left -= len(ones)
            byte += 64
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little"))
        return int(self._value(np.array([i]), np.array([8 * byte + int(ones[left])]))[0])

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.high_bits, bitorder="little"))
        return self._value(np.arange(self.size), ones)
