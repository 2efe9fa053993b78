"""Personal data against the plain regular expressions. All addresses and numbers are made up."""

from __future__ import annotations

import os
import re

import numpy as np

from touchline.llm.personal_data import find_personal_data, known_spans, luhn, reliabilities

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Made up for the test.
TEXTS = [
    "", "a@b.c x@y z@@q.de a.b+c@d-e.f.g@h.i", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0004 10.0.0.1.", "4539 1488 0343 6467 and 4539148803436468",
    "+49 (30) 123-4567 +1+2 +1234567 +123456789012345678", "é@x.yz 😀 me@host.org", "@a.b me@ me@.com me@x.com.", "12-34 5678 9012 3456 7", "+1 2.3.4.5 4111-1111-1111-1111",
]


def plain(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [("email", *m.span()) for m in EMAIL.finditer(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def test_known_spans():
    for text in [*TEXTS, " ".join(TEXTS), "".join(TEXTS)]:
        assert known_spans(text) == plain(text), text
    assert known_spans("x" * 300_000 + "@" + "1" * 300_000) == []


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_reliable_labelers_win():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.4
    vote = lambda right: np.where(rng.random(4000) < right, 1, -1) * np.where(truth, 1, -1)
    votes = np.stack([vote(0.95), vote(0.9), vote(0.85), vote(0.5)], axis=1)
    chance = reliabilities(votes, np.ones(len(votes)))
    assert ((chance > 0.5) == truth).mean() > 0.94


def test_doubtful_spans_and_odd_rows(spark):
    rows = [(i, f"my ssn is {200 + i}-45-{6000 + i} ok") for i in range(40)] + [(100 + i, f"order 000-00-{1000 + i}x") for i in range(40)]
    rows += [(300, None), (301, ""), (302, "mail a@b.cd"), (302, "mail a@b.cd"), (303, "IBAN DE89 3704 0044 0532 0130 00.")]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, known string").repartition(3)
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert [len(got[i].added) for i in (5, 105, 300, 301, 303)] == [1, 0, 0, 0, 1]
    assert tuple(got[302].known[0]) == ("email", 5, 11)
    assert not find_personal_data(docs.limit(0)).collect()


def test_real_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in find_personal_data(docs).collect():
        assert [tuple(s) for s in r.known] == plain(texts[r.doc_id])
