"""Word shingles of whole text columns, hashed in numpy straight from Arrow buffers.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
A text's set holds its distinct shingles of ``k`` words; a text with fewer
words has its whole word sequence as its one shingle, and a text without words
has an empty set. Shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are hashed at once, unless one text is longer.
BLOCK_BYTES = 1 << 20

_RNG = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = _RNG.integers(1, 1 << 63, 256, np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_LETTER[_SPACE] = 0
_PLACE = _RNG.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, grown as texts need them."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, BLOCK_BYTES)
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)]), dtype=np.uint64)
                for x in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up, self.down


_POWERS = _Powers()


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's bytes in blocks: number of the first text, bytes, and where each text starts and ends."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word, the number of the first word of each text, and the byte where each word starts."""
    inside = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[offsets] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), starts
    up, down = _POWERS.upto(len(data))
    sums = np.add.reduceat(_LETTER[data] * up[: len(data)], starts)
    return mix(sums * down[starts]), np.searchsorted(starts, offsets), starts


def runs_of_words(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` words."""
    mixed = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for i in range(k):
        mixed += words[i : i + len(mixed)] * _PLACE[i]
    return mix(mixed)


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    for _, data, offsets in text_blocks(column):
        words, bounds, _ = word_hashes(data, offsets)
        mixed = runs_of_words(words, k)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= k:
                yield np.unique(mixed[a : b - k + 1])
            elif b > a:
                yield mix(np.array([(words[a:b] * _PLACE[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def set_key(hashes: np.ndarray) -> tuple[int, int]:
    """128 bits that tell one set of hashes from another, as two signed longs."""
    parts = hashes.sum(dtype=np.uint64), mix(hashes + np.uint64(1)).sum(dtype=np.uint64)
    return tuple(int(np.uint64(p).astype(np.int64)) for p in parts)
