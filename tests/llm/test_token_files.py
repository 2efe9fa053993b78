"""Token files: exact round trips, single documents, damage, odd rows and an empty table."""

from __future__ import annotations

import io
import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from touchline.llm import token_files
from touchline.llm.storage import fresh_folder
from touchline.llm.token_files import TokenFileReader, TokenFileWriter, read_documents, token_file_index, write_token_files
from touchline.llm.wordpieces import BYTE_VOCABULARY, WORD_VOCABULARY, byte_encoder, load_tokenizer, vocabulary_path, word_encoder

# Made-up fragments that tokenizers treat in special ways.
ATOMS = [" ", "  ", "\n", "\t", "a", "B", "É", "'s", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<", "23", ",", "...", "日本",
         "x" * 60, "ß", "\x1c", "\x85", "word", "_", "é", "́", "😀", "\x0b", "1.5", "U.S."]


def texts(n, seed=1):
    rng = random.Random(seed)
    return [None, "", *("".join(rng.choice(ATOMS) for _ in range(rng.randint(0, 14))) for _ in range(n)), "long, " * 50_000, "y" * 5000]


@pytest.mark.parametrize("encoder,name", [(byte_encoder, BYTE_VOCABULARY), (word_encoder, WORD_VOCABULARY)])
def test_columns_are_encoded_as_the_library_does(encoder, name):
    path, rows = vocabulary_path(None, name), texts(8000)
    library = load_tokenizer(path)
    column = pa.array(["not part of it", *rows]).slice(1)
    for text, ids in zip(rows, encoder(path).encode_all(column), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_a_file_gives_back_each_document_and_notices_damage():
    rng, path = np.random.default_rng(2), tempfile.mkstemp()[1]
    documents = [rng.integers(0, 1 << 32, n, dtype=np.uint32).astype("<u4").tobytes() for n in (0, 1, 700, 3, 0, 64, 64, 5000, 0)]
    writer = TokenFileWriter(open(path, "wb"), frame=256)
    for i, ids in enumerate(documents):
        writer.add(i, ids)
    writer.close()
    reader = TokenFileReader(pa.OSFile(path))
    for i in random.Random(3).sample(range(len(documents)), len(documents)):
        assert b"".join(reader.parts(i)) == documents[i]
    data = open(path, "rb").read()
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == b"".join(documents)                       # any reader of the format can unpack the whole file
    with pytest.raises((ValueError, zstandard.ZstdError)):
        broken = TokenFileReader(pa.BufferReader(data[:40] + bytes([data[40] ^ 255]) + data[41:]))
        list(broken.parts(2))


def test_documents_come_in_order_with_their_checksums(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME", 1024)
    rows = [(i * 7 % 501, t, "x", i) for i, t in enumerate(texts(400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string, start int").repartition(5)
    files = write_token_files(docs, fresh_folder(spark, "token-files"))
    assert all(os.path.exists(r.path.removeprefix("file:")) for r in files.collect())
    library, start = load_tokenizer(vocabulary_path(None, BYTE_VOCABULARY)), 0
    got = token_file_index(files).orderBy("start").collect()
    expected = {}
    for r, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert tuple(r) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start, expected[doc_id] = start + len(ids) // 4, ids
    wanted = spark.createDataFrame([(0,), (77,), (77,), (9999,), (None,)], "doc_id long")
    assert {r.doc_id: bytes(r.ids) for r in read_documents(files, wanted).collect()} == {i: expected[i] for i in (0, 77)}


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    got = token_file_index(write_token_files(docs, fresh_folder(spark, "token-files"))).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 1), (1, 1, 2), (1, 3, 2), (1, 5, 2)]
    assert token_file_index(write_token_files(docs.limit(0), fresh_folder(spark, "token-files"))).count() == 0
