"""Library tokenizers applied through per-worker caches of short pieces.

Both vocabularies split text before any merge, so the tokens of a text are the
tokens of its pieces side by side, as long as it is cut only where the
tokenizer itself always cuts. Pieces repeat heavily, so each worker looks most
of them up and calls the library only for new ones.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from touchline.llm.piece_stream import SPACE, VISIBLE, WHITE, encode_column, stretches
from touchline.llm.tree_concatenation import LEAF, encode_long_word

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

# Entries a worker keeps before it starts afresh; about 60 MB.
CACHE_ENTRIES = 400_000
# Longest piece worth keeping, in bytes.
CACHED_BYTES = 48


def vocabulary_path(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The library's tokenizer without truncation or padding, one per worker."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCache(dict):
    """A dictionary that works out missing values and keeps those of short keys."""

    def __init__(self, work, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.work, self.entries = work, entries

    def __missing__(self, piece):
        value = self.work(piece)
        if len(piece) <= CACHED_BYTES:
            if len(self) >= self.entries:
                self.clear()
            self[piece] = value
        return value


# Lower-case Latin letters that normalising leaves as they are.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
_TAIL = b".,!?;:"


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _spelling() -> dict[int, str]:
    return dict(enumerate(byte_letters()))


def spell(piece: bytes) -> str:
    """Bytes as the characters that stand for them in byte-level vocabularies."""
    return piece.decode("latin-1").translate(_spelling())


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordEncoder:
    """Ids of the word vocabulary for whole texts, as little-endian 32-bit bytes.

    The vocabulary drops white space and never merges across it, so a text is
    cut at ASCII white space. A word splits again before its closing
    punctuation when an ASCII letter or digit stands there, which is always a
    boundary.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.words = PieceCache(self._word)
        self.cores = PieceCache(self._core, CACHE_ENTRIES // 2)
        self.spaced = PieceCache(self._spaced)

    def _library(self, piece: bytes) -> bytes:
        return id_bytes(self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids)

    def _core(self, core: bytes) -> bytes:
        text = core.decode()
        if len(core) <= CACHED_BYTES and _PLAIN_WORD.fullmatch(text):
            return id_bytes([t.id for t in self.tokenizer.model.tokenize(text if core.isascii() else spell(core))])
        return self._library(core)

    def _word(self, word: bytes) -> bytes:
        if len(word) > LEAF and b"<|" not in word:
            return self._long(word.decode())
        core = word.rstrip(_TAIL)
        if core and len(core) < len(word) and core[-1:].isalnum():
            return self.cores[core] + self.cores[word[len(core):]]
        return self.cores[word]

    def _long(self, word: str) -> bytes:
        """A word too long for one call, by tree concatenation of each part that stays whole."""
        normal = self.tokenizer.normalizer.normalize_str(word)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        ids = [encode_long_word(self.tokenizer.model.tokenize, part) for part, _ in parts]
        return np.concatenate([np.empty(0, np.int64), *ids]).astype("<u4").tobytes()

    def pieces(self, text: str) -> list[bytes]:
        """The words of a text; upper case matters only to special strings."""
        data = text.encode()
        return (data if b"<|" in data else data.lower()).split()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.pieces(text)))

    def _spaced(self, piece: bytes) -> bytes:
        """A piece with the white space around it, as cut from a column."""
        word = piece.removeprefix(b" ")
        if len(word) <= CACHED_BYTES and word.isalpha():  # ASCII letters alone
            return id_bytes([t.id for t in self.tokenizer.model.tokenize(word.lower().decode())])
        words = (piece if b"<|" in piece else piece.lower()).split()
        return b"".join(self._word(w) if len(w) > LEAF else self._core(w) for w in words)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column, in order."""
        for _, part in stretches(texts):
            ids, begins = encode_column(part, self.spaced.__getitem__, WHITE, ~WHITE)
            yield from (ids[a:b] for a, b in zip(begins.tolist(), begins[1:].tolist()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return WordEncoder(path)


class ByteEncoder:
    """Ids of the byte-level vocabulary for whole columns of text."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.pieces = PieceCache(self._piece)

    def _piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if len(piece) <= CACHED_BYTES and text[0] == " " and text[1:].isalpha():
            return id_bytes([t.id for t in self.tokenizer.model.tokenize(spell(piece))])
        return id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column, in order."""
        for _, part in stretches(texts):
            ids, begins = encode_column(part, self.pieces.__getitem__, SPACE, VISIBLE)
            yield from (ids[a:b] for a, b in zip(begins.tolist(), begins[1:].tolist()))


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The worker's encoder for a byte-level vocabulary file, kept between tasks."""
    return ByteEncoder(path)
