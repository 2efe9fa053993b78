"""Collocations against counting every phrase by hand, with odd rows (all texts made up)."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from touchline.llm import phrases
from touchline.llm.phrases import collocations


def by_hand(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,:;!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i:i + k]]}
        scored = []
        for p, a in found.items():
            if p not in hidden:
                score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def corpus(n=1500, seed=5):
    rng = random.Random(seed)
    words = ["the", "The", "of", "a", "é", "É", "zu", "\xa0", "x'y", "日本", *(f"w{i}" for i in range(25))]
    fixed = ["north sea oil field", "once upon a time there", "a b a b a b", "of of of of of of of"]
    rows = []
    for _ in range(n):
        parts = [rng.choice(words) if rng.random() < 0.9 else rng.choice(fixed) for _ in range(rng.randint(0, 25))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "en", "de", None, ""])))
    return rows + [(None, "en"), ("", None), ("  . ,", "fr"), ("only words", "it")] + [("same row again", "en")] * 40


@pytest.mark.parametrize("sample,stretch,top,slots", [
    (0.05, 1 << 24, 2000, 1 << 20), (0.0, 3000, 10, 1 << 20), (1.0, 1 << 24, 2000, 1 << 20), (0.02, 1 << 24, 2000, 1 << 8)])
def test_collocations_equal_counting_all_phrases(spark, monkeypatch, sample, stretch, top, slots):
    """Whatever the sample proposes: nothing, some or everything; the smallest filter lets many others through."""
    monkeypatch.setattr(phrases, "TEXT", stretch)
    monkeypatch.setattr(phrases, "SLOTS", (slots, slots))
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string").repartition(3)
    got = collocations(docs, top=top, min_count=12, sample=sample)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, 12, top)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
