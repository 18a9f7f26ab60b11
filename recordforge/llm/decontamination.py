"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes the words at the marked places of a mask and ignores those
between, so it still matches where an ignored word was replaced. Hashes of
training texts are joined with those of the benchmark, and the words around
each hit are compared to tell real overlaps from chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm.bloom import bloom_filter, may_contain
from recordforge.llm.words import NO_PUNCTUATION, mix, slices, text_words
from recordforge.session import Workspace

MASKS = ("11101011011", "11011100111", "11110001111")
MARGIN = 24  # words kept on either side of hits
_ODD = np.random.default_rng(77).integers(1, 1 << 62, size=(len(MASKS), 16), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def seeds(words: np.ndarray, bounds: np.ndarray, masks: tuple[str, ...] = MASKS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, where in ``words`` its seeds start and their hashes. Seeds do not cross texts."""
    for mask in masks:
        number = MASKS.index(mask) if mask in MASKS else 0
        at = np.arange(max(0, len(words) - len(mask) + 1))
        at = at[at + len(mask) <= np.repeat(bounds[1:], np.diff(bounds))[at]]
        total = np.zeros(len(at), dtype=np.uint64)
        for k, mark in enumerate(mask):
            if mark == "1":
                total += words[at + k] * _ODD[number, k]
        yield at, mix(total)


def benchmark_seeds(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item``, its ``words``, and its ``seeds`` with their offsets. A text shorter than a mask is one seed as a whole."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in slices(batch[1]):
                for i, content in enumerate(run):
                    words, bounds = text_words([content], NO_PUNCTUATION)
                    masks = MASKS if len(words) >= len(MASKS[0]) else ("1" * len(words),) if len(words) else ()
                    found = [{"hash": h, "at": a} for at, hashes in seeds(words, bounds, masks)
                             for h, a in zip(hashes.view(np.int64).tolist(), at.tolist())]
                    yield pa.record_batch([batch[0].slice(first + i, 1), pa.array([words.view(np.int64)], pa.list_(pa.int64())),
                                           pa.array([found], pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())])))],
                                          ["item", "words", "seeds"])

    kind = items.schema[key].dataType.simpleString()
    return items.select(key, text).mapInArrow(hashed, f"item {kind}, words array<long>, seeds array<struct<hash:long,at:int>>")


def _stretches(docs: DataFrame, bits: np.ndarray, masks: tuple[str, ...], key: str, text: str) -> DataFrame:
    """Runs of words around possible hits: ``key``, ``start`` (index of the first word), ``words``, ``hits``."""
    hit_kind = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in slices(batch[1]):
                words, bounds = text_words(run, NO_PUNCTUATION)
                hits = []
                for mask, (at, hashes) in zip(masks, seeds(words, bounds, masks)):
                    kept = may_contain(bits, hashes)
                    at, hashes = at[kept], hashes[kept]
                    if mask not in MASKS:  # a whole short text is the same wherever it stands: its first place in a document is enough
                        owner = np.searchsorted(bounds, at, side="right") - 1
                        order = np.lexsort((at, hashes, owner))
                        at, hashes, owner = at[order], hashes[order], owner[order]
                        fresh = np.ones(len(at), dtype=bool)
                        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                        at, hashes = at[fresh], hashes[fresh]
                    hits.append((at, hashes))
                at, hashes = map(np.concatenate, zip(*hits))
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order].view(np.int64)
                owner = np.searchsorted(bounds, at, side="right") - 1
                cuts = np.flatnonzero((np.diff(at) > 2 * MARGIN) | (np.diff(owner) > 0)) + 1
                rows = []
                for some in np.split(np.arange(len(at)), cuts) if len(at) else []:
                    doc = owner[some[0]]
                    start = max(bounds[doc], at[some[0]] - MARGIN)
                    end = min(bounds[doc + 1], at[some[-1]] + len(MASKS[0]) + MARGIN)
                    rows.append((first + doc, start - bounds[doc], words[start:end].view(np.int64),
                                 [{"hash": h, "at": a} for h, a in zip(hashes[some].tolist(), (at[some] - start).tolist())]))
                if rows:
                    docs_at, starts, texts, found = zip(*rows)
                    yield pa.record_batch([batch[0].take(pa.array(docs_at)), pa.array(starts, pa.int64()),
                                           pa.array(texts, pa.list_(pa.int64())), pa.array(found, hit_kind)],
                                          ["key", "start", "words", "hits"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(search, f"key {kind}, start long, words array<long>, hits array<struct<hash:long,at:int>>")


def best_overlap(left: np.ndarray, right: np.ndarray, shift: int, penalty: int = 3) -> tuple[int, int, int]:
    """The best stretch of equal words with ``right`` laid over ``left`` from ``shift`` on.

    Each equal word counts 1 and each replaced one ``-penalty``; the stretch with
    the highest sum wins. Returns its start in ``left``, its length and its equal words.
    """
    start = max(0, shift)
    end = min(len(left), shift + len(right))
    equal = left[start:end] == right[start - shift:end - shift]
    total = np.concatenate(([0], np.cumsum(np.where(equal, 1, -penalty))))
    gain = total - np.minimum.accumulate(total)
    last = int(gain.argmax())
    first = int(np.flatnonzero(total[:last + 1] == total[:last + 1].min())[-1])
    return start + first, last - first, int(equal[first:last].sum())


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 12, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Overlaps of ``docs`` with benchmark texts: ``key, item_key, first_word, n_words, n_equal``.

    One row, the longest overlap, for each text and item that share at least
    ``least`` words in a row, of which one in four may be replaced where the
    others hold. Items of fewer words count where a text holds them whole, word for
    word. Case and punctuation do not matter. Null and empty texts match nothing;
    repeated rows count once.
    """
    work = Workspace(docs.sparkSession, "leaks")
    items = work.keep(benchmark_seeds(benchmark, item_key, item_text).withColumn("item_row", F.monotonically_increasing_id()), "items")
    hashes = items.select("item_row", F.inline("seeds")).select("item_row", "hash", F.col("at").alias("item_at"))
    short = items.select(F.size("words").alias("n")).filter(F.col("n").between(1, len(MASKS[0]) - 1)).distinct().collect()
    masks = (*MASKS, *("1" * row["n"] for row in short))
    found = _stretches(docs, bloom_filter(hashes, "hash"), masks, key, text).withColumn("stretch", F.monotonically_increasing_id())
    found = work.keep(found, "stretches")
    lines = (found.select("stretch", F.inline("hits")).join(hashes, "hash")
             .select("stretch", "item_row", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    @F.arrow_udf("struct<start:int,n_words:int,n_equal:int>")
    def overlap(left: pa.Array, right: pa.Array, shift: pa.Array) -> pa.Array:
        rows = [best_overlap(np.array(a.as_py()), np.array(b.as_py()), s.as_py()) for a, b, s in zip(left, right, shift)]
        columns = [pa.array(c, pa.int32()) for c in zip(*rows)] or [pa.array([], pa.int32())] * 3
        return pa.StructArray.from_arrays(columns, ["start", "n_words", "n_equal"])

    pairs = (lines.join(found.select("stretch", "key", F.col("start").alias("from"), F.col("words").alias("left")), "stretch")
             .join(items.select("item_row", "item", F.col("words").alias("right")), "item_row")
             .withColumn("overlap", overlap("left", "right", "shift")))
    best = F.max(F.struct("overlap.n_words", "overlap.n_equal", (-(F.col("from") + F.col("overlap.start"))).alias("at")))
    whole = (F.size("right") < least) & (F.col("overlap.n_equal") == F.size("right"))
    return (pairs.filter((F.col("overlap.n_words") >= least) | whole).groupBy("key", "item").agg(best.alias("best"))
            .select(F.col("key").alias(key), F.col("item").alias(item_key), (-F.col("best.at")).alias("first_word"),
                    "best.n_words", "best.n_equal"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the passage's place and length in words."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
