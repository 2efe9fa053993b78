"""Token operators against the tokenizers library on odd texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from touchline.llm.packing import END_OF_DOCUMENT, WINDOW, fullest, pack, plan_windows
from touchline.llm.text_codec import encode_and_decode
from touchline.llm.token_counts import count_tokens
from touchline.llm.tree_concatenation import encode_long_word
from touchline.llm.wordpieces import load_tokenizer, vocabulary_path

# Made up for the test: white space of all kinds, accents, special strings, long words.
ODD_TEXTS = [
    None, "", " ", "\n\n  \t", "Plain words, here. And HERE!", "  two  spaces   then\n\n new  line ", "It's we'll O'Neil's 'tis",
    "Él está aquí; ÇA VA? Straße ÖL ŒUVRE", "é combining ́alone", "a<|endoftext|>b  <|endoftext|> c <|ENDOFTEXT|>", "a b c d  x",
    "x" * 9000, "abcthionersa" * 1500, "a1b2c3" * 2000, "日本語のテキスト です。 emoji 👩‍👩‍👧 ok", "tab\tand\x0bvt\x0cff\x1cfs\x85nel", "12345 6,789.00 3rd. 42!",
    "word, word. word; (word) word). [x]. a... b!? <b>bold</b> x<y", " lead", "trail ", "ſtrange K kelvin İstanbul ΑΣ ΣΑΣ", "​zero width​ .", "×÷ ÷a a÷b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other") for i, t in enumerate(ODD_TEXTS)] + [(4, ODD_TEXTS[4], None), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def library_ids(name: str, text: str | None) -> list[int]:
    return load_tokenizer(vocabulary_path(None, name)).encode(text or "", add_special_tokens=False).ids


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_codec_equals_library(docs):
    tokenizer = load_tokenizer(vocabulary_path(None, "word_bpe_49k.json"))
    got = by_id(encode_and_decode(docs, keep_ids=True))
    assert len(got) == len(ODD_TEXTS) + 1
    for i, text in enumerate(ODD_TEXTS):
        ids = library_ids("word_bpe_49k.json", text)
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, repr(text)
        assert got[i].n_tokens == len(ids)
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_counts_equal_library(docs):
    got = by_id(count_tokens(docs, limit=100, entries=5, proposals=3))
    for i, text in enumerate(ODD_TEXTS):
        n = len(library_ids("byte_bpe_50k.json", text))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 100), repr(text)


def test_real_texts_equal_library(spark):
    texts = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    counts, codes = by_id(count_tokens(texts)), by_id(encode_and_decode(texts))
    for r in texts.collect():
        assert counts[r.doc_id].n_tokens == len(library_ids("byte_bpe_50k.json", r.text))
        ids = np.array(library_ids("word_bpe_49k.json", r.text), "<u4").tobytes()
        assert codes[r.doc_id].ids_sha256 == hashlib.sha256(ids).hexdigest()


def test_tree_concatenation_equals_one_call():
    model, rng = load_tokenizer(vocabulary_path(None, "word_bpe_49k.json")).model, random.Random(1)
    for letters in ("ab", "aaab", "thioners", "aeioubcdfgst"):
        for size in (1, 5, 300, 1500):
            word = "".join(rng.choice(letters) for _ in range(size))
            expected = [t.id for t in model.tokenize(word)]
            assert encode_long_word(model.tokenize, word, leaf=16, reach=1).tolist() == expected
    assert encode_long_word(model.tokenize, "a" * 999, leaf=7, reach=1).tolist() == [t.id for t in model.tokenize("a" * 999)]


def test_fullest_matches_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 12): rng.randint(1, 4) for _ in range(4)}
        room, sums = rng.randint(1, 30), {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = fullest(sorted(counts, reverse=True), counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)


def test_plan_uses_each_piece_once():
    counts = {7: 1_000_000, 3: 10, 1: 2, 10: 4}
    patterns, spare = plan_windows(counts, 10)
    used = dict(spare)
    for pattern, times in patterns:
        assert sum(k * n for k, n in pattern.items()) == 10
        for k, n in pattern.items():
            used[k] = used.get(k, 0) + n * times
    assert used == counts


@pytest.mark.parametrize("window", [16, WINDOW])
def test_packing_is_gapless_and_complete(docs, window):
    rows = pack(docs, window=window, keep_ids=True).collect()
    sequences, documents = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.ids))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= window
    assert sum(sum(n for _, n in s) < window for s in sequences.values()) <= 1
    for i, text in enumerate(ODD_TEXTS):
        expected = np.array(library_ids("word_bpe_49k.json", text) + [END_OF_DOCUMENT], "<u4").tobytes()
        pieces = sorted(documents[i, len(expected) // 4])
        assert b"".join(ids for _, ids in dict(pieces).items()) == expected


def test_empty_tables(docs):
    none = docs.limit(0)
    assert not pack(none).collect() and not count_tokens(none).collect() and not encode_and_decode(none).collect()
