"""Token ids of whole columns of text: each distinct piece is encoded once, the rest is copying.

A batch of texts is one run of bytes. It is cut where the tokenizer itself
always cuts, the pieces are numbered by a hash table, the tokenizer sees each
distinct piece once per worker, and the ids are gathered by number. Only the
distinct pieces ever become Python objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at a time, apart from a single longer text.
STRETCH = 4 << 20


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Which byte values lie in one of the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# A piece starts at a space before a visible character. "<" may open a special string, which sets
# its own boundaries. The last range opens the letters and signs from U+00C0 to U+07FF.
SPACE = byte_table((0x20, 0x20))
WHITE = byte_table((0x20, 0x20), (0x09, 0x0D))
VISIBLE = byte_table((0x21, 0x3B), (0x3D, 0x7E), (0xC3, 0xDF))
# Punctuation after a letter or digit starts a piece too, so that a word is the same with and without it.
PLAIN = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
CLOSING = np.isin(np.arange(256), list(b".,!?;:"))


def stretches(texts: pa.Array, size: int = STRETCH) -> Iterator[tuple[int, pa.Array]]:
    """Slices of about ``size`` bytes with the number of their first row."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def encode_column(texts: pa.Array, ids_of: Callable[[bytes], bytes], before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column of texts, and where those of each text start (with the end of the last).

    ``ids_of`` gives the little-endian 32-bit ids of a piece. Pieces start at
    bytes of ``before`` that precede one of ``after``. A null text has no ids.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_binary())])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return np.empty(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    begins = bounds - bounds[0]
    cut = np.zeros(len(data) + 1, bool)
    cut[: len(data) - 1] = before[data[:-1]] & after[data[1:]]
    cut[begins[1:] - 1] = False  # the next byte belongs to another text
    cut[1 : len(data)] |= PLAIN[data[:-1]] & CLOSING[data[1:]]
    cut[begins] = True
    places = np.flatnonzero(cut[:-1])
    offsets = np.append(places, len(data))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(places), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    numbered = pieces.dictionary_encode()
    distinct = pa.array(list(map(ids_of, numbered.dictionary.to_pylist())), pa.large_binary())
    found = distinct.take(numbered.indices)
    ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset : found.offset + len(found) + 1]
    ids = np.frombuffer(found.buffers()[2] or b"", "<u4", count=int(ends[-1]) // 4)
    return ids, ends[np.searchsorted(places, begins)] // 4
