"""Language identification: averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shingles import text_blocks

UNKNOWN = "und"
# Labelled texts to learn from, spread evenly over the languages; bounds what reaches the driver.
SAMPLE = 4000
BUCKETS = 1 << 14
WIDTH = 16
SUBWORDS = (2, 3, 4)
EPOCHS = 12
# Bytes of text that are looked up at once.
BLOCK_BYTES = 1 << 18
# Share of held-back texts that may be wrong among the accepted ones.
ERROR = 0.01

_RNG = np.random.default_rng(42)
_CODE = _RNG.integers(1, 1 << 32, 256, np.uint32)
_CODE[65:91] = _CODE[97:123]
_CODE[[b for b in range(128) if not chr(b).isalpha()]] = 0  # word ends
_PLACE = _RNG.integers(1, 1 << 32, max(SUBWORDS), np.uint32) | np.uint32(1)


def subword_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of the subwords of a column's texts, in blocks, and where each text starts.

    Subwords are runs of 2 to 4 bytes, word ends included. Each text lists the
    runs that start in it; the last few bytes of a text start none.
    """
    for _, data, offsets in text_blocks(column, BLOCK_BYTES):
        code = _CODE[np.append(data, np.zeros(max(SUBWORDS), np.uint8))]
        found = np.empty((len(data), len(SUBWORDS)), np.uint32)
        hashed = np.zeros(len(data), np.uint32)
        for i in range(max(SUBWORDS)):
            hashed = hashed + code[i : i + len(data)] * _PLACE[i]
            if i + 1 in SUBWORDS:
                found[:, SUBWORDS.index(i + 1)] = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(18)
        yield found, offsets


@dataclass(frozen=True)
class LanguageModel:
    """What workers need: a score of each subword bucket for each language."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        scaled = np.exp(scaled - scaled.max(axis=1, keepdims=True))
        return scaled / scaled.sum(axis=1, keepdims=True)

    def logits(self, column: pa.Array) -> np.ndarray:
        """Mean subword score of each text, plus the bias."""
        rows = []
        for found, offsets in subword_buckets(column):
            sizes = np.diff(offsets)
            sums = np.zeros((len(sizes), len(self.languages)))
            if len(found):
                scored = self.scores[found].sum(axis=1)
                sums[sizes > 0] = np.add.reduceat(scored, offsets[:-1][sizes > 0])
            rows.append(sums / np.maximum(sizes, 1)[:, None] / len(SUBWORDS) + self.bias)
        return np.concatenate(rows)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's buckets with their shares."""
    for batch in batches:
        buckets, shares = [], []
        for found, offsets in subword_buckets(batch.column(1)):
            for start, end in zip(offsets[:-1], offsets[1:]):
                counts = np.bincount(found[start:end].ravel(), minlength=1)
                used = np.flatnonzero(counts)
                buckets.append(used.astype(np.int32))
                shares.append((counts[used] / max(counts.sum(), 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], ["lang", "buckets", "shares"]
        )


def _fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Stochastic gradient descent on the embeddings and the softmax layer."""
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.3, (BUCKETS, WIDTH))
    weights, bias = rng.normal(0, 0.3, (WIDTH, classes)), np.zeros(classes)
    for epoch in range(EPOCHS):
        rate = 1.0 - epoch / EPOCHS
        for i in rng.permutation(len(texts)):
            used, shares = texts[i]
            hidden = shares @ embeddings[used]
            odds = hidden @ weights + bias
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            back = weights @ wrong
            weights -= 0.5 * rate * np.outer(hidden, wrong)
            bias -= 0.05 * rate * wrong
            # Shares are small; scaling by their square sum gives every text a like step.
            embeddings[used] -= rate * np.outer(shares / max(shares @ shares, 1e-9), back) * 0.5
    return embeddings @ weights, bias


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``.

    Rows without a language or text are left out. The model learns from about
    ``sample`` texts, as many of each language as there are; every fifth is
    held back to calibrate: a temperature makes scores match how often they
    are right, and the threshold is the least score from which at most 1 % of
    the accepted texts are wrong. Without any labelled row there is no
    language, and every text is unknown.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    each = sample / len(languages)
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, each / n)))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < shares[F.col("lang")] * 1_000_003).limit(2 * sample)
    table = chosen.mapInArrow(_features, "lang string, buckets array<int>, shares array<float>").toArrow()
    texts = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(table["buckets"], table["shares"])]
    labels = np.array([languages.index(lang) for lang in table["lang"].to_pylist()], int)
    order = np.random.default_rng(1).permutation(len(texts))
    held, learnt = order[::5], np.delete(order, np.s_[::5]) if len(order) > 1 else order
    scores, bias = _fit([texts[i] for i in learnt], labels[learnt], len(languages))
    logits = np.array([s @ scores[b] + bias for b, s in (texts[i] for i in held)]).reshape(len(held), -1)
    return _calibrated(LanguageModel(languages, scores.astype(np.float32), bias, 1.0, 0.0), logits, labels[held])


def _calibrated(model: LanguageModel, logits: np.ndarray, labels: np.ndarray) -> LanguageModel:
    if not len(labels):
        return model
    with_heat = [LanguageModel(model.languages, model.scores, model.bias, t, 0.0) for t in np.geomspace(0.05, 20, 60)]
    best = min(with_heat, key=lambda m: -np.log(m.probabilities(logits)[np.arange(len(labels)), labels] + 1e-12).mean())
    odds = best.probabilities(logits)
    score, right = odds.max(axis=1), odds.argmax(axis=1) == labels
    order = np.argsort(-score)
    errors = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(errors <= ERROR)
    # All accepted: then only scores that say nothing are refused.
    least = 1 / len(model.languages) if len(good) and good[-1] == len(order) - 1 else score[order[good[-1]]] if len(good) else 1.0
    return LanguageModel(model.languages, model.scores, model.bias, best.temperature, float(least))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the language of every whole text.

    Only ``text`` is looked at. ``lang_pred`` is the likeliest language and
    ``score`` its calibrated probability. A text that is null or has no letter
    is ``und`` with score 0. ``accepted`` says whether the score reaches the
    model's threshold. Other columns stay; those three are replaced if there.
    An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text, added = F.col("text").cast("string"), ["lang_pred", "score", "accepted"]
    known = F.coalesce(text.rlike("\\p{L}"), F.lit(False))
    guess = "guess" + "_" * max(map(len, docs.columns))  # no column has this name
    kept = [f"`{c}`" for c in docs.columns if c not in added]
    return docs.withColumn(guess, _predictor(shared)(text, known)).select(*kept, *(F.col(f"{guess}.{c}").alias(c) for c in added))


def _predictor(shared):
    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pa.Array, with_letters: pa.Array) -> pa.Array:
        model, known = shared.value, with_letters.to_numpy(zero_copy_only=False).astype(bool)
        names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if model.languages and len(texts):
            odds = model.probabilities(model.logits(texts))
            names[known] = np.array(model.languages, object)[odds.argmax(axis=1)][known]
            score[known] = odds.max(axis=1)[known]
        accepted = (names != UNKNOWN) & (score >= model.threshold)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(accepted, pa.bool_())], ["lang_pred", "score", "accepted"])

    return predict
