"""Byte-pair encoding of one very long word as a tree of short encodings.

Joining two encodings is exact when a re-encoded window around the join shares
a token with the left side and one with the right side: every two neighbouring
tokens of the result then stood side by side in some true encoding, and
neighbours that are right in one text are right in every text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Characters that one leaf of the tree encodes at once.
LEAF = 2048
# Tokens on each side of a join in the first window.
REACH = 8

Tokens = tuple[np.ndarray, np.ndarray]  # start of each token in the word, its id


def _shared(one: Tokens, other: Tokens) -> tuple[int, int] | None:
    """Positions of a token that both encodings have at the same place."""
    keys = [starts * (1 << 20) + ids for starts, ids in (one, other)]
    _, here, there = np.intersect1d(*keys, return_indices=True)
    return (int(here[0]), int(there[0])) if len(here) else None


def _join(encode: Callable[[int, int], Tokens], left: Tokens, right: Tokens, end: int, reach: int) -> Tokens:
    """The encoding of two adjacent stretches, of which the second ends at ``end``."""
    while True:
        whole_left, whole_right = reach >= len(left[0]), reach >= len(right[0])
        first = 0 if whole_left else len(left[0]) - reach
        last = len(right[0]) if whole_right else reach
        window = encode(int(left[0][first]), end if whole_right else int(right[0][last]))
        head = (first, 0) if whole_left else _shared((left[0][first:], left[1][first:]), window)
        tail = (last, len(window[0])) if whole_right else _shared((right[0][:last], right[1][:last]), window)
        if head and tail:
            before = head[0] if whole_left else first + head[0]
            return tuple(np.concatenate([left[i][:before], window[i][head[1] : tail[1]], right[i][tail[0] :]]) for i in (0, 1))
        reach *= 2


def encode_long_word(tokenize: Callable[[str], list], word: str, leaf: int = LEAF, reach: int = REACH) -> np.ndarray:
    """Ids of ``word``, equal to those of ``tokenize(word)``.

    ``tokenize`` gives the library's tokens of a string whose characters stand
    for bytes; a mark that it appends at the end of a word does not count as text.
    """

    def encode(start: int, end: int) -> Tokens:
        tokens = tokenize(word[start:end])
        sizes = [len(t.value.removesuffix("</w>")) for t in tokens]
        return start + np.cumsum([0, *sizes[:-1]]), np.array([t.id for t in tokens], np.int64)

    edges = [*range(0, max(len(word), 1), leaf), len(word)]
    level = [(encode(a, b), b) for a, b in zip(edges, edges[1:])]
    while len(level) > 1:
        pairs = [(_join(encode, a, b, end, reach), end) for (a, _), (b, end) in zip(level[::2], level[1::2])]
        level = pairs + level[2 * len(pairs) :]
    return level[0][0][1]
