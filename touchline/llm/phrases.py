"""Phrases whose words stand together more often than chance, mined by Toivonen's method.

A sample of the documents proposes frequent phrases. One pass over all
documents then counts exactly every phrase whose first and whose last words are
both proposed: the proposals themselves and their negative border, the shortest
phrases around them. If a phrase of the border turns out frequent, longer ones around it
may be missing, so a further pass counts every phrase that holds one of these.
That closes the border: the shortest part of a frequent phrase that was not
proposed has proposed first and last words, so the first pass found it. The
sample thus decides how much is left to the second pass, never what is found.

Most of the border is rare. Before it is counted, all of it is thrown into a
fixed number of buckets; phrases of a bucket with too few occurrences in all are
surely rare and need no count of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.key_filter import KeyFilter
from touchline.llm.piece_stream import stretches
from touchline.llm.storage import stored

MOST_WORDS = 5
MIN_COUNT = 100
SAMPLE = 0.05
# Bytes of text whose phrases are counted together before they are shuffled.
TEXT = 4 << 20
# Buckets of the rough count, and how many of them travel together.
BUCKETS, CHUNK = 1 << 23, 1 << 17
# Slots of the filter of proposed phrases, each a bit to broadcast.
SLOTS = 1 << 20, 1 << 28

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BLANK = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_COUNTS = "size int, prefix long, last long, word string, n long"
_KEY = ["size", "prefix", "last", "word"]


def joined(prefix: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The number of a phrase from those of its first words and of its last word, 64 bits."""
    x = prefix.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + last.view(np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))).view(np.int64)


def _numbers(texts: list[str | bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts)).view(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a column in lower case, with the piece of text and the row that each is in."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_binary())])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]]
    inside, begins = ~_BLANK[data], bounds[:-1] - bounds[0]
    opens = np.zeros(len(data) + 1, bool)
    opens[1:-1] = ~inside[:-1]
    opens[begins] = True                                      # a word never reaches into the next text
    starts = np.flatnonzero(inside & opens[:-1])
    kept = np.flatnonzero((inside & opens[:-1])[inside])
    letters = data[inside]
    offsets = np.append(kept, len(letters))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    rows = np.searchsorted(bounds[1:] - bounds[0], starts, "right")
    return words, np.searchsorted(np.flatnonzero(_BREAKS[data]), starts) + rows, rows


def phrases_in(texts: pa.Array, langs: pa.Array, known: KeyFilter | None, missed: KeyFilter | None = None) -> Iterator[tuple]:
    """The phrases of one stretch of text by size: ``(size, prefix, last, word, phrase)``, a row for each occurrence.

    Without ``known`` these are all phrases; else those whose first and last
    words are known as phrases. With ``missed`` they are those that this left
    out for holding a missed phrase. Size 0 are all words of each language.
    """
    words, pieces, rows = split_words(texts)
    if not len(words):
        return
    numbered, language = words.dictionary_encode(), pc.fill_null(langs, "und").dictionary_encode()
    last = _numbers(numbered.dictionary.to_pylist())[numbered.indices.to_numpy()]
    prefix = _numbers(language.dictionary.to_pylist())[language.indices.to_numpy()[rows]]
    phrase, shift = joined(prefix, last), 0
    if missed is None:
        yield 0, np.zeros(len(rows), np.int64), prefix, language.dictionary.take(language.indices.take(pa.array(rows))), prefix
        yield 1, prefix, last, words, phrase
    counted, fits, holds = np.ones(len(last), bool), np.ones(len(last), bool), np.zeros(len(last), bool)
    while shift < MOST_WORDS - 1 and len(phrase) > 1:
        # Phrase i of the size before, and the one that starts a word later, make up the longer phrase i.
        test = counted if known is None else known.has(phrase) & counted
        if missed is not None:
            holds = (holds | missed.has(phrase)) & fits
        prefix, shift = phrase[:-1], shift + 1
        together = pieces[shift:] == pieces[: len(pieces) - shift]
        counted = test[:-1] & test[1:] & together            # by the first pass
        fits = (test | holds)[:-1] & (test | holds)[1:] & together
        holds = holds[:-1] | holds[1:]
        phrase = joined(prefix, last[shift:])
        chosen = np.flatnonzero(counted if missed is None else fits & ~counted)
        yield shift + 1, prefix[chosen], last[shift:][chosen], None, phrase[chosen]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    for batch in _gathered(batches):
        for start, texts in stretches(batch.column(0), TEXT):
            yield texts, batch.column(1).slice(start, len(texts))


def _count(docs: DataFrame, known: bytes | None, missed: bytes | None = None, heavy: bytes | None = None) -> DataFrame:
    """Exact counts of the phrases that ``phrases_in`` chooses in all documents, light buckets left out."""
    share = docs.sparkSession.sparkContext.broadcast((known, missed, heavy))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, missed, heavy = (KeyFilter(bits) if bits is not None else None for bits in share.value)
        for texts, langs in _stretches(batches):
            for size, prefix, last, word, phrase in phrases_in(texts, langs, known, missed):
                chosen = np.flatnonzero(heavy.has(phrase)) if heavy and size else np.arange(len(phrase))
                _, at, n = np.unique(phrase[chosen], return_index=True, return_counts=True)
                at = chosen[at]
                text = pa.nulls(len(at), pa.string()) if word is None else word.take(pa.array(at)).cast(pa.large_string()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), size, np.int32)), pa.array(prefix[at]), pa.array(last[at]), text, pa.array(n, pa.int64())],
                    [*_KEY, "n"])

    return docs.mapInArrow(run, _COUNTS).groupBy(*_KEY).agg(F.sum("n").alias("n"))


def _heavy_buckets(docs: DataFrame, known: bytes, min_count: int) -> bytes:
    """A filter of the buckets whose phrases occur ``min_count`` times or more taken together."""
    share, small = docs.sparkSession.sparkContext.broadcast(known), np.min_scalar_type(min_count)

    def throw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = KeyFilter(share.value), np.zeros(BUCKETS, np.int64)
        for texts, langs in _stretches(batches):
            for size, *_, phrase in phrases_in(texts, langs, known):
                if size:
                    buckets, n = np.unique(phrase & (BUCKETS - 1), return_counts=True)
                    totals[buckets] += n
        rough = np.minimum(totals, min_count).astype(small)
        for chunk in np.flatnonzero(rough.reshape(-1, CHUNK).any(axis=1)).tolist():
            part = rough[chunk * CHUNK : (chunk + 1) * CHUNK].tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([part], pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, totals = None, None
        for chunk, counts in ((c.as_py(), n.as_buffer()) for batch in batches for c, n in zip(*batch.columns)):
            if chunk != at:
                if at is not None:
                    yield bits(at, totals)
                at, totals = chunk, np.zeros(CHUNK, np.int64)
            totals += np.frombuffer(counts, small)
        if at is not None:
            yield bits(at, totals)

    def bits(chunk: int, totals: np.ndarray) -> pa.RecordBatch:
        packed = np.packbits(totals >= min_count, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([packed], pa.binary())], ["chunk", "bits"])

    thrown = docs.mapInArrow(throw, "chunk int, counts binary").repartition("chunk").sortWithinPartitions("chunk")
    found = {r["chunk"]: bytes(r["bits"]) for r in thrown.mapInArrow(add, "chunk int, bits binary").collect()}
    return b"".join(found.get(chunk, bytes(CHUNK // 8)) for chunk in range(BUCKETS // CHUNK))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches put together up to a stretch of text, so that more repeats meet before the shuffle."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= TEXT:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _with_number(rows: DataFrame) -> DataFrame:
    """The rows with ``phrase``, the number of the whole phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = joined(batch["prefix"].to_numpy(), batch["last"].to_numpy()) if batch.num_rows else np.empty(0, np.int64)
            yield batch.append_column("phrase", pa.array(numbers, pa.int64()))

    return rows.mapInArrow(run, f"{_COUNTS}, phrase long")


def _filter_of(phrases: DataFrame) -> bytes:
    wanted = 1 << (16 * phrases.count()).bit_length()
    return KeyFilter.of(phrases, "phrase", min(max(wanted, SLOTS[0]), SLOTS[1]))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample: float = SAMPLE) -> DataFrame:
    """``(lang, words, phrase, f)``: every phrase of up to five words seen ``min_count`` times or more, exactly counted.

    Takes ``text`` and ``lang``. Rows of no words are totals: ``f`` counts all
    words of the language. Phrases travel as 64-bit numbers with the number of
    their first words and of their last, so two are mixed up only if these agree
    by chance as well.
    """
    docs = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    # Drawn row by row, so that of many copies of a text some are in the sample.
    chosen = docs.where(F.rand(0) < sample)
    least = max(2, int(min_count * sample / 2))
    proposed = stored(_with_number(_count(chosen, None).where(f"size > 0 AND n >= {least}")), "proposed").select("phrase")
    known = _filter_of(proposed)
    counts = _count(docs, known, heavy=_heavy_buckets(docs, known, min_count)).where(f"size = 0 OR n >= {min_count}")
    found = stored(_with_number(counts), "counted")
    missed = stored(_missing(found, known), "missed")
    if not missed.isEmpty():
        found = found.unionByName(stored(_with_number(_count(docs, known, _filter_of(missed)).where(f"n >= {min_count}")), "counted"))
    return _spelled(found)


def _missing(found: DataFrame, known: bytes) -> DataFrame:
    """Frequent phrases outside the filter whose longer neighbours have not been counted."""
    share = found.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KeyFilter(share.value)
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(~known.has(batch["phrase"].to_numpy())))

    return found.where(f"size BETWEEN 1 AND {MOST_WORDS - 1}").select("phrase").mapInArrow(run, "phrase long")


def _spelled(found: DataFrame) -> DataFrame:
    """Phrases written out: each is one of a word less, which is frequent too, and a last word."""
    langs = found.where("size = 0").select(F.col("last").alias("prefix"), F.col("word").alias("lang"), "n")
    level = found.where("size = 1").join(langs.select("prefix", "lang"), "prefix").select(
        "lang", "phrase", "last", F.array("word").alias("words"), "n")
    # A frequent phrase's words are frequent in its own language, so they are looked up there.
    vocabulary = stored(level.select("lang", "last", F.col("words")[0].alias("word")), "vocabulary")
    levels = [langs.select("lang", F.lit(0).alias("words"), F.lit("").alias("phrase"), F.col("n").alias("f"))]
    for size in range(1, MOST_WORDS + 1):
        levels.append(level.select("lang", F.lit(size).alias("words"), F.array_join("words", " ").alias("phrase"), F.col("n").alias("f")))
        longer = found.where(F.col("size") == size + 1).select("prefix", "last", "phrase", "n")
        shorter = level.select("lang", F.col("phrase").alias("prefix"), "words")
        level = longer.join(shorter, "prefix").join(vocabulary, ["lang", "last"]).select(
            "lang", "phrase", "last", F.concat("words", F.array("word")).alias("words"), "n")
    whole = levels[0]
    for part in levels[1:]:
        whole = whole.unionByName(part)
    return stored(whole, "phrases")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, sample: float = SAMPLE) -> DataFrame:
    """The phrases of each language that hold together best, by their weakest cut.

    Takes ``text`` and ``lang`` (null: ``und``); other columns are ignored.
    Letters A-Z count as lower case. Phrases have two to five words, within a
    piece between punctuation or line breaks, and occur ``min_count`` times or
    more, overlaps and repeated rows included. Cutting a phrase of frequency
    ``a`` into parts of frequencies ``l`` and ``r`` gives the score
    ``floor(1000 * a * n / (l * r))``, with ``n`` words in all; the lowest
    counts, ties to the shortest first part. A phrase is left out if a longer
    frequent one contains it each time. Null and empty texts have no words; an
    empty table gives no rows.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``: at most ``top`` rows a language, best score first, then greater
    ``a``, then by phrase.
    """
    phrases = frequent_phrases(docs, min_count, sample)
    counts, totals = phrases.where("words > 0"), phrases.where("words = 0").select("lang", F.col("f").alias("n"))
    long = counts.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))

    inside = "flatten(transform(sequence(2, size(w) - 1), k -> transform(sequence(1, size(w) - k + 1), i -> array_join(slice(w, i, k), ' '))))"
    contained = long.where("size(w) > 2").select("lang", "a", F.explode(F.expr(inside)).alias("phrase"))
    contained = contained.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = long.join(contained, ["lang", "phrase"], "left").where("within IS NULL OR within < a")

    cuts = kept.select("lang", "phrase", "a", F.explode(F.expr(
        "transform(sequence(1, size(w) - 1), k -> named_struct('k', k, 'left', array_join(slice(w, 1, k), ' '), "
        "'right', array_join(slice(w, k + 1, size(w)), ' ')))")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    parts = counts.select("lang", "phrase", "f")
    scored = (
        cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
        .join(totals, "lang")
        .withColumn("score", F.expr(
            "(CAST(a AS DECIMAL(38,0)) * 1000BD * CAST(n AS DECIMAL(38,0))) DIV (CAST(l AS DECIMAL(38,0)) * CAST(r AS DECIMAL(38,0)))"))
    )
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "n", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
