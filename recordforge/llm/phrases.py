"""Phrases whose words occur together far more often than apart.

Every word opens one window: the word and those that follow it in its piece of text, as
lead columns, padded where the piece ends. Only these longest windows are counted. A
ROLLUP over their columns then adds up ever shorter prefixes, and since each occurrence of
a phrase is the prefix of exactly one window, that counts the phrases of every length.

A window also ends where no frequent phrase can go on, at a run of up to three words that
is rare in all texts. Most windows then are short, and equal ones are added up before they
leave their task. Rare runs are told from frequent ones by a filter of fixed size, which may
let rare ones through but never holds a frequent one back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordforge.llm.bloom import bloom_filter, may_contain
from recordforge.llm.words import SLICE_BYTES, mix, slices, word_hashes
from recordforge.session import Workspace

LONGEST = 5
LEAST = 100
TOP = 2000
COUNTER_BITS = 30

PIECE_ENDS = b".,;:!?\n\v\f\r"
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[list(b" \t")] = False
_WORD = re.compile(rb"[^ \t.,;:!?\n-\r]+")


def _parts(text: bytes) -> Iterator[bytes]:
    """A text, cut between pieces where it is long."""
    at = 0
    while len(text) - at > SLICE_BYTES:
        end = max(text.rfind(mark, at, at + SLICE_BYTES) for mark in PIECE_ENDS)
        if end < at:
            break
        yield text[at:end]
        at = end + 1
    yield text[at:]


def _words(batch: pa.RecordBatch) -> Iterator[tuple[bytes, list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a batch: the text, the groups, and each word's start, hash, group number and whether the next word is in its piece."""
    names = batch["part"].to_pylist()
    for first, run in slices(batch["text"]):
        parts = [(names[first + i], part) for i, text in enumerate(run) for part in _parts(text)]
        groups = sorted({name for name, _ in parts})
        at = 0
        while at < len(parts):
            end, size = at, 0
            while end < len(parts) and (end == at or size + len(parts[end][1]) <= SLICE_BYTES):
                size += len(parts[end][1]) + 1
                end += 1
            data = b"\n".join(part for _, part in parts[at:end])
            starts, hashes = word_hashes(data, _IN_WORD)
            bounds = np.cumsum([len(part) + 1 for _, part in parts[at:end]])
            group = np.array([groups.index(name) for name, _ in parts[at:end]])[np.searchsorted(bounds, starts, side="right")]
            piece = np.cumsum(_ENDS_PIECE[np.frombuffer(data, dtype=np.uint8)], dtype=np.int64)[starts]
            yield data, groups, starts, hashes, group, np.append(piece[1:] == piece[:-1], False)[:len(starts)]
            at = end


def _grams(groups: list[str], hashes: np.ndarray, group: np.ndarray, goes_on: np.ndarray) -> list[np.ndarray]:
    """For every word within its group the counters of the word, and of it with the next one and the next two (-1 where its piece ends)."""
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in groups], dtype=np.uint64)
    gram, whole = mix(hashes ^ salts[group]) if len(hashes) else hashes, np.ones(len(hashes), dtype=bool)
    grams = [(gram >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    for k in (1, 2):
        gram, whole = gram.copy(), whole & np.append(goes_on[k - 1:], np.zeros(k - 1, dtype=bool))[:len(hashes)]
        gram[:-k] = mix(gram[:-k] * np.uint64(3) + hashes[k:])
        grams.append(np.where(whole, (gram >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), -1))
    return grams


def _frequent(texts: DataFrame, least: int) -> np.ndarray:
    """A filter that holds every run of one to three words found ``least`` times or more in a group.

    Runs are counted by hash in 2^``COUNTER_BITS`` counters. Runs that share a counter only let
    each other through. A slice of text sends its counts as two small numbers each, packed by
    the part of the counters that they belong to.
    """
    low = 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, groups, _, hashes, group, goes_on in _words(batch):
                grams, counts = np.unique(np.concatenate(_grams(groups, hashes, group, goes_on)), return_counts=True)
                grams, counts = grams[grams >= 0], np.minimum(counts[grams >= 0], least)
                places, first = np.unique(grams >> 16, return_index=True)
                yield pa.record_batch([pa.array(places, pa.int32()), _packed((grams % low).astype(np.uint16), first),
                                       _packed(counts.astype(np.uint16), first)], ["place", "grams", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, counters = None, np.zeros(low)

        def often() -> pa.RecordBatch:
            found = np.flatnonzero(counters >= least) if place is not None else np.empty(0, dtype=np.int64)
            return pa.record_batch([pa.array(_filter_hash(found + (place or 0) * low).view(np.int64))], ["gram"])

        for batch in batches:
            for own, grams, counts in zip(*(batch[c].to_pylist() for c in ("place", "grams", "counts"))):
                if own != place:
                    yield often()
                    place, counters = own, np.zeros(low)
                counters[np.frombuffer(grams, dtype=np.uint16)] += np.frombuffer(counts, dtype=np.uint16)
        yield often()

    counted = texts.mapInArrow(count, "place int, grams binary, counts binary").repartition("place").sortWithinPartitions("place")
    return bloom_filter(counted.mapInArrow(add, "gram long"), "gram")


def _packed(numbers: np.ndarray, first: np.ndarray) -> pa.Array:
    """Runs of numbers, each from its entry in ``first`` to the next, as binary values."""
    offsets = np.append(first, len(numbers)) * numbers.itemsize
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(numbers)])


def _filter_hash(grams: np.ndarray) -> np.ndarray:
    return mix(grams.astype(np.uint64) + np.uint64(1))


def _window_counts(texts: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """``part, w1, w2, ..., n``: the longest window of every word, padded with empty texts, added up by slice."""
    columns = [f"w{k + 1}" for k in range(longest)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, groups, starts, hashes, group, goes_on in _words(batch):
                if not len(hashes):
                    continue
                grams = _grams(groups, hashes, group, goes_on)
                known, pair, triple = (may_contain(frequent, _filter_hash(g)) & (g >= 0) for g in grams)
                _, first, number = np.unique(hashes[known], return_index=True, return_inverse=True)
                vocabulary = pa.array(["", *(_WORD.match(data, at).group().lower().decode() for at in starts[known][first].tolist())])
                ids = np.zeros(len(hashes) + longest, dtype=np.int64)
                ids[:len(hashes)][known] = number + 1
                # Equal windows get equal numbers: first by group and first word, then word by word for those that go on.
                _, window = np.unique(group * len(vocabulary) + ids[:len(hashes)], return_inverse=True)
                length, on, top = np.ones(len(hashes), dtype=np.int64), np.flatnonzero(known), int(window.max()) + 1
                for k in range(1, longest):
                    on = on[pair[on + k - 1]]
                    on = on[triple[on + k - 2]] if k > 1 else on
                    longer, number = np.unique(window[on] * len(vocabulary) + ids[on + k], return_inverse=True)
                    window[on], length[on], top = top + number, k + 1, top + len(longer)
                counts, example = np.bincount(window, minlength=top), np.zeros(top, dtype=np.int64)
                example[window] = np.arange(len(hashes))
                example, counts = example[counts > 0], counts[counts > 0]
                leads = [vocabulary.take(pa.array(np.where(length[example] > k, ids[example + k], 0))) for k in range(longest)]
                yield pa.record_batch([pa.array(groups).take(pa.array(group[example])), *leads, pa.array(counts)], ["part", *columns, "n"])

    return texts.mapInArrow(count, f"part string, {', '.join(f'{c} string' for c in columns)}, n long").groupBy("part", *columns).agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, text: str = "text", part: str = "lang", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``part, phrase, size, n``: phrases of up to ``longest`` words found ``least`` times or more in a part of the texts.

    The row of size 0 counts all words of the part. A-Z count as a-z, ``.,;:!?`` and line ends
    separate pieces of text, spaces and tabs separate words. Null texts are empty, and rows
    with a null part form the part ``und``.
    """
    texts = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("und")).alias("part"), F.col(text).alias("text"))
    columns = [f"w{k + 1}" for k in range(longest)]
    windows = _window_counts(texts, _frequent(texts, least), longest)
    prefixes = windows.rollup("part", *columns).agg(F.sum("n").alias("n"))
    last = F.coalesce(*[F.col(c) for c in reversed(columns)])  # columns that a prefix leaves out are null, padding is empty
    size = sum(F.col(c).isNotNull().cast("int") for c in columns)
    return (prefixes.filter(F.col("part").isNotNull() & (last.isNull() | ((last != "") & (F.col("n") >= least))))
            .select("part", F.concat_ws(" ", *columns).alias("phrase"), size.alias("size"), "n"))


def collocations(docs: DataFrame, text: str = "text", part: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each part whose words belong together most: ``part, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words with ``a`` occurrences (``least`` or more) is cut in two
    where the score, the whole part of 1000·a·n / (l·r), is lowest; ``l`` and ``r`` count the two
    sides and ``n`` all words of the part. The first such cut counts. Phrases that only ever occur
    within one longer phrase are left out. Order: score and ``a`` descending, then the phrase by its bytes.
    """
    work = Workspace(docs.sparkSession, "phrases")
    counts = work.keep(phrase_counts(docs, text, part, longest, least), "counts")
    phrases = counts.filter("size > 0")
    longer = phrases.filter("size > 2").select("part", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    free = phrases.filter("size > 1").join(longer, ["part", "phrase", "n"], "left_anti")

    cuts = free.withColumnRenamed("n", "a").withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "part", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"))
    sides = {side: phrases.select("part", F.col("phrase").alias(name), F.col("n").alias(side)) for side, name in (("l", "left"), ("r", "right"))}
    totals = counts.filter("size = 0").select("part", "n")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.expr("(1000 * a_ * n_) div (l_ * r_)")
    scored = (cuts.join(sides["l"], ["part", "left"]).join(sides["r"], ["part", "right"]).join(totals, "part")
              .withColumns({f"{c}_": value for c, value in wide.items()}).withColumn("score", score))
    lowest = scored.groupBy("part", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("part").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("part", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= top).select(F.col("part").alias(part), "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the documents of each language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
