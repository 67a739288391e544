"""Vectorised word hashing of Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters.
A-Z count as a-z. A word's hash is a polynomial in a random table of byte
values, taken from prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 19  # bytes hashed at once, so the working arrays stay in cache
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

SLICE_BYTES = 6 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]


class _Powers:
    """Powers of the multiplier and of its inverse, as many as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * _BLOCK)
            steps = np.full(size, _MULTIPLIER, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps)
            steps[1:] = _INVERSE
            self.down = np.cumprod(steps)
        return self.up, self.down


_powers = _Powers()


class TextBytes(NamedTuple):
    """UTF-8 bytes of all texts of a batch and where each text begins."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word hashes of a batch; text i has hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> TextBytes:
    """The bytes of a text column without copying them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return TextBytes(np.empty(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return TextBytes(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part has about SLICE_BYTES of text at most, which
    bounds the memory of the arrays made from it. A text is never cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def word_spans(text: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end byte of every word; no word reaches over two texts."""
    n = len(text.data)
    if n == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = ~SPACE[text.data]
    cut = np.zeros(n + 1, bool)
    cut[text.offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    finishes = inside
    finishes[:-1] &= ~inside[1:] | cut[1:n]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def hash_words(column: pa.Array | pa.ChunkedArray) -> Words:
    """Hash every word of every text of an Arrow column."""
    text = text_bytes(column)
    starts, ends = word_spans(text)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        origin = starts[at]
        part = text.data[origin:ends[to - 1]]
        up, down = _powers.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * up[:len(part)], out=sums[1:])
        first, last = starts[at:to] - origin, ends[at:to] - origin
        hashes[at:to] = mix((sums[last] - sums[first]) * down[first])
        at = to
    return Words(hashes, np.searchsorted(starts, text.offsets), starts, ends)


def ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions begins[i] .. begins[i] + lengths[i] - 1 of all i, in order."""
    shift = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(begins - shift, lengths)
