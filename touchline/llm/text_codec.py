"""Encoding whole texts to token ids and decoding them again."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.wordpieces import WORD_VOCABULARY, load_tokenizer, vocabulary_path, word_encoder


@lru_cache(maxsize=2)
def token_strings(path: str) -> list[bytes]:
    """The text of each id, by id."""
    by_text = load_tokenizer(path).get_vocab(with_added_tokens=True)
    strings = [b""] * (max(by_text.values()) + 1)
    for text, i in by_text.items():
        strings[i] = text.encode()
    return strings


def decode(path: str, ids: bytes) -> bytes:
    """The UTF-8 text of little-endian ids: the vocabulary has no decoder, so token texts joined by spaces."""
    return b" ".join(map(token_strings(path).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text with the word vocabulary and decode the ids.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words come from
    worker caches. A word too long for that is encoded as a tree of short
    stretches, joined exactly (``tree_concatenation``), so time and memory stay
    in proportion to its length. A null text counts as empty: no ids and an
    empty decoded text. Repeated rows are encoded one by one; an empty table
    gives no rows.

    Returns ``doc_id``, ``n_tokens``, and SHA-256 digests of the ids
    (little-endian unsigned 32-bit) and of the decoded text, as a manifest to
    check stored copies against. With ``keep_ids`` also ``ids`` and ``decoded``.
    """
    path = vocabulary_path(tokenizer_dir, WORD_VOCABULARY)
    fields = [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    fields += [("ids", pa.binary()), ("decoded", pa.string())] * keep_ids
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary, decoded string" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(first, 1000), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = encoder.encode(text.as_py() or "")
                    decoded = decode(path, ids)
                    row = (doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())
                    rows.append(row + (ids, decoded.decode()) * keep_ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, schema)
