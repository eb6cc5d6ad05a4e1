"""Vectorised hashing of the words and word shingles of UTF-8 texts.

Texts arrive as Arrow string arrays. They are hashed in blocks of a few megabytes, so
memory does not depend on the batch size; one text longer than a block is a block itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets of its texts) per block; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


class PolynomialHash:
    """Hashes of any byte ranges of a block from one prefix sum, modulo 2**64."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            size = max(len(data) + 1, BLOCK_BYTES + 1)
            factors = np.full(size, BASE)
            factors[0] = 1
            type(self)._powers = np.cumprod(factors)
            factors[1:] = pow(int(BASE), -1, 1 << 64)
            type(self)._inverses = np.cumprod(factors)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: len(data)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverses[starts])


def word_ranges(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a block, and for each text the number of words before it.

    `separator` tells for each of the 256 byte values whether it separates words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    starts_here = inside[1:] & ~inside[:-1]
    ends_here = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts_here[cuts] = True
    ends_here[cuts] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, words lower-cased from A-Z.

    A text of fewer than `width` words has one shingle, its whole word sequence; a null,
    empty or blank text has none.
    """
    for _, data, offsets in text_blocks(texts):
        starts, ends, before = word_ranges(data, offsets)
        words = PolynomialHash(LOWER[data]).ranges(starts, ends)
        shingles = words[: max(0, len(words) - width + 1)]
        for k in range(1, width):
            shingles = mix(shingles * BASE + words[k : len(words) - width + 1 + k])
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            elif b > a:
                value = np.array([b - a], np.uint64)
                for word in words[a:b]:
                    value = mix(value * BASE + word)
                yield value
            else:
                yield np.zeros(0, np.uint64)
