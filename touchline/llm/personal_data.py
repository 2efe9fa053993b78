"""Personal data in texts: known forms, and doubtful spans judged by weak supervision."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# Spans that the classifier learns from; bounds what reaches the driver.
SAMPLE = 20_000
FEATURES = 1 << 10
# Characters around a span that labelers and the classifier look at.
AROUND = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Forms that are personal data only sometimes: national ids, bank accounts, phones without a country code.
DOUBTFUL = {
    "id_number": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "local_phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
}
# Words that announce each form, in the text before it.
ANNOUNCED = {
    "id_number": re.compile(r"\b(ssn|social|security|tax|id)\b", re.I),
    "account": re.compile(r"\b(iban|account|bank|konto|compte|cuenta)\b", re.I),
    "local_phone": re.compile(r"\b(phone|tel|telephone|call|mobile|cell|fax)\b", re.I),
}
REFUTED = re.compile(r"\b(isbn|order|invoice|item|part|version|serial|example|sample)\b", re.I)
# Countries whose accounts have the checked form.
ACCOUNT_COUNTRIES = frozenset("AD AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MC MT NL NO PL PT RO SE SI SK SM".split())


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every address, found from its @ so that a long word is read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", end)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four known forms, by kind and start."""
    spans = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p) <= 3 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _by_form(kind: str, found: str) -> int:
    """Regular form and check digits."""
    digits = re.sub("[^0-9]", "", found)
    if len(set(digits)) <= 2:
        return -1
    if kind == "id_number":
        return -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 0
    if kind == "account":
        plain = found.replace(" ", "")
        return 1 if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else -1
    return -1 if digits[0] in "01" or digits[3] in "01" else 0


def _by_list(kind: str, found: str) -> int:
    """Lists of known prefixes."""
    if kind == "account":
        return 1 if found[:2] in ACCOUNT_COUNTRIES else -1
    return -1 if kind == "local_phone" and "555" in found[:9] else 0


def labels(kind: str, found: str, before: str, after: str) -> list[int]:
    """Each labeler's vote on a doubtful span: 1 personal, -1 not, 0 no opinion."""
    announced = 1 if ANNOUNCED[kind].search(before) else 0
    refuted = -1 if REFUTED.search(before) or re.match(r"[A-Za-z_/]", after) else 0
    return [_by_form(kind, found), _by_list(kind, found), announced, refuted]


def _features(kind: str, found: str, before: str, after: str) -> list[int]:
    """Hashed features of a span: its kind, its shape and the words around it."""
    shape = re.sub("[0-9]", "9", re.sub("[A-Za-z]", "a", found))
    words = [f"<{w.lower()}" for w in re.findall(r"\w+", before)[-4:]] + [f">{w.lower()}" for w in re.findall(r"\w+", after)[:2]]
    return sorted({zlib.crc32(f"{kind}{x}".encode()) % FEATURES for x in ("", shape, *words)})


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    doubt_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.string()), ("features", pa.list_(pa.int32()))]))
    for batch in batches:
        known, doubtful = [], []
        for scalar in batch.column(1):
            text = scalar.as_py() or ""
            spans = known_spans(text)
            known.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            found = []
            for kind, form in DOUBTFUL.items() if _DIGIT.search(text) else ():
                for m in form.finditer(text):
                    if any(start < m.end() and m.start() < end for _, start, end in spans):
                        continue
                    context = kind, m[0], text[max(0, m.start() - AROUND) : m.start()], text[m.end() : m.end() + AROUND]
                    votes = ",".join(map(str, labels(*context)))
                    found.append({"kind": kind, "start": m.start(), "end": m.end(), "votes": votes, "features": _features(*context)})
            doubtful.append(found)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, known_type), pa.array(doubtful, doubt_type)], ["doc_id", "known", "doubtful"])


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that spans with each row of votes are personal, by expectation-maximisation.

    Every labeler has its own rates of each vote on personal and on other
    spans. They start from the majority vote, and chances and rates then
    improve each other in turn.
    """
    chance = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    seen = np.stack([votes == v for v in (-1, 0, 1)], axis=2)
    for _ in range(rounds):
        logs = []
        for weight in (chance * counts, (1 - chance) * counts):
            rates = np.einsum("n,nlv->lv", weight, seen) + 0.5
            rates /= rates.sum(axis=1, keepdims=True)
            logs.append(np.log(weight.sum() + 1) + np.einsum("nlv,lv->n", seen, np.log(rates)))
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return chance


def _span_classifier(features: list[np.ndarray], chances: np.ndarray, rounds: int = 20) -> np.ndarray:
    """A logistic model of the features that learns the estimated chances."""
    weights, rng = np.zeros(FEATURES), np.random.default_rng(0)
    for r in range(rounds):
        for i in rng.permutation(len(features)):
            used = features[i]
            weights[used] -= 0.3 / (1 + r) * (1 / (1 + np.exp(-weights[used].sum())) - chances[i])
    return weights


def find_personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Find the spans of personal data in every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. ``known`` holds
    e-mail addresses, IP addresses, card and phone numbers, each kind leftmost
    and without overlaps. ``added`` holds national ids, bank accounts and local
    phone numbers that do not overlap those, if the classifier finds them more
    likely personal than not. Places count code points from 0; ends are
    exclusive; both lists go by kind, then start. A null text counts as empty
    and has no spans. Repeated rows are searched one by one. An empty table
    gives no rows.

    Form, lists of prefixes and context vote on each doubtful span. How far
    each can be trusted is estimated over the vote counts of all spans. The
    classifier then learns from at most about ``sample`` spans.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    span = "struct<kind: string, start: bigint, end: bigint"
    found = texts.mapInArrow(_search, f"doc_id long, known array<{span}>>, doubtful array<{span}, votes: string, features: array<int>>>")
    found = stored(found, "personal-data")
    spans = found.select(F.explode("doubtful").alias("span")).select("span.*")
    patterns = spans.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    if not patterns:
        return found.select("doc_id", "known", F.expr(f"CAST(array() AS array<{span}>>)").alias("added"))
    chances = reliabilities(np.array([[int(v) for v in p.votes.split(",")] for p in patterns]), np.array([p.n for p in patterns]))
    by_votes = {p.votes: c for p, c in zip(patterns, chances)}
    share = sample / sum(p.n for p in patterns)
    learnt = spans.where(F.pmod(F.xxhash64("features", "start"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * sample).select("votes", "features").collect()
    weights = _span_classifier([np.array(r.features) for r in learnt], np.array([by_votes[r.votes] for r in learnt]))
    table = F.array(*(F.lit(float(w)) for w in weights))
    personal = F.filter("doubtful", lambda s: F.aggregate(s["features"], F.lit(0.0), lambda a, i: a + table[i]) > 0)
    return found.select("doc_id", "known", F.transform(personal, lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(f"array<{span}>>").alias("added"))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
