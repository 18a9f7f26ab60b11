"""Language-model scores from word classes.

Every word belongs to one class, and a text is scored by how likely each class
follows the one before and how likely the class emits the word. Classes come
from exchange clustering: frequent words move, round by round, to the class
that makes the training text likeliest; rarer words then join the class that
fits their neighbours best over the whole training text. The corpus is tokenised once into packs of texts
whose words are numbered locally; all later passes work on those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm.words import slices, text_words
from recordforge.session import Workspace

PACK_BYTES = 1 << 24
CLASSES = 32  # beside the class of the end of a text, which comes last
FREQUENT = 1 << 14  # words that take part in the exchange
ROUNDS = 6
UNKNOWN = -1
PART_TOKENS = 1 << 19


def tokenised(docs: DataFrame, held_out: Column, key: str, text: str) -> DataFrame:
    """Packs of texts: keys, who is held out, words per text, word numbers, and each number's hash and training count."""
    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, run in slices(batch["text"], PACK_BYTES):
                hashes, bounds = text_words(run)
                held = batch["held"].slice(first, len(run))
                words, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                order = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which compress well
                place = np.empty(len(order), dtype=np.int32)
                place[order] = np.arange(len(order), dtype=np.int32)
                codes, words = place[codes], words[order]
                learned = np.repeat(~held.to_numpy(zero_copy_only=False), np.diff(bounds))
                seen = np.bincount(codes[learned], minlength=len(words))
                yield pa.record_batch(
                    [pa.array([batch["key"].slice(first, len(run)).to_pylist()], pa.list_(batch["key"].type)), pa.array([held.to_pylist()]),
                     pa.array([np.diff(bounds)]), pa.array([pa.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)]),
                     pa.array([words.view(np.int64)], pa.list_(pa.int64())), pa.array([seen], pa.list_(pa.int64()))],
                    ["keys", "held", "sizes", "codes", "words", "counts"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(packs, f"keys array<{kind}>, held array<boolean>, sizes array<long>, codes binary, "
                                  "words array<long>, counts array<long>")


class Pack(NamedTuple):
    codes: np.ndarray
    sizes: np.ndarray
    held: np.ndarray

    def parts(self) -> Iterator[Pack]:
        """The same texts in runs of about ``PART_TOKENS`` tokens; a text starts afresh, so each can be worked on by itself."""
        ends, first = np.cumsum(self.sizes + 1), 0
        while first < len(self.sizes):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + PART_TOKENS, side="right")))
            yield Pack(self.codes[done - first:ends[last - 1] - last], self.sizes[first:last], self.held[first:last])
            first = last

    def sequence(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of every token, ends of texts included, the class before it, and whether to learn from it.

        A word of unknown class keeps the class before it in force.
        """
        ends = np.cumsum(self.sizes + 1) - 1
        tokens = np.full(len(self.codes) + len(self.sizes), CLASSES, dtype=np.int32)
        is_word = np.ones(len(tokens), dtype=bool)
        is_word[ends] = False
        tokens[is_word] = classes[self.codes]
        known = np.maximum.accumulate(np.where(tokens != UNKNOWN, np.arange(len(tokens)), -1))
        before = np.concatenate(([-1], known[:-1]))
        return tokens, np.where(before >= 0, tokens[before], CLASSES), np.repeat(~self.held, self.sizes + 1)


def _pack(row: dict) -> Pack:
    sizes = np.array(row["sizes"], dtype=np.int64)
    planes = np.frombuffer(pa.decompress(row["codes"], 4 * int(sizes.sum()), "zstd", asbytes=True), dtype=np.uint8)
    return Pack(np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel(), sizes, np.array(row["held"], dtype=bool))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows with their lists of numbers as arrays; null stays None."""
    plain = lambda value: value.values.to_numpy(zero_copy_only=False) if value.is_valid else None
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i].as_py() if name in ("keys", "held", "codes") else plain(batch[name][i])
                   for name in batch.schema.names}


def _summed(packs: DataFrame, columns: list[str], size: int, count) -> np.ndarray:
    """Sum over all packs of a fixed-size array of counts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for row in _rows(batches):
            total += count(row)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = packs.select(*columns).mapInArrow(add, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return total


def _look_up(words: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Index of each word in a sorted table, or -1."""
    if not len(table):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return np.where(table[at] == words, at, -1)


def exchange(packs: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the ``frequent`` words (sorted hashes), and the counts of class after class.

    Each round counts, over the whole training text, which classes stand next to
    each word. Half of the words then move to their best class, one after the other,
    while the rest stay. The counts per word are bounded by ``FREQUENT`` and ``CLASSES``.
    """
    size, classes = len(frequent), np.arange(len(frequent)) % CLASSES
    grow = lambda x: x * np.log(np.maximum(x, 1))

    def count(assigned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def neighbours(row: dict) -> np.ndarray:
            place = _look_up(row["words"], frequent)
            of = np.where(place >= 0, assigned[place] if size else 0, UNKNOWN)
            return sum(part_neighbours(pack, place, of) for pack in _pack(row).parts())

        def part_neighbours(pack: Pack, place: np.ndarray, of: np.ndarray) -> np.ndarray:
            tokens, before, learned = pack.sequence(of)
            word = np.full(len(tokens), -1)
            word[np.delete(np.arange(len(tokens)), np.cumsum(pack.sizes + 1) - 1)] = place[pack.codes]
            right = (word >= 0) & learned
            left = right[:-1] & (tokens[1:] >= 0)
            return (np.bincount(word[right] * (CLASSES + 1) + before[right], minlength=size * (CLASSES + 1) * 2)
                    + np.bincount((size + word[:-1][left]) * (CLASSES + 1) + tokens[1:][left], minlength=size * (CLASSES + 1) * 2))

        found = _summed(packs, ["codes", "sizes", "held", "words"], size * (CLASSES + 1) * 2, neighbours)
        return found.reshape(2, size, CLASSES + 1)

    for turn in range(ROUNDS):
        after, ahead = count(classes)
        follows, leads = np.zeros((CLASSES + 1, CLASSES + 1)), np.zeros((CLASSES + 1, CLASSES + 1))
        np.add.at(follows, classes, after)  # by class of the word, then class before it
        np.add.at(leads, classes, ahead)
        for w in np.flatnonzero((np.arange(size) // CLASSES + turn) % 2 == 0):
            follows[classes[w]] -= after[w]
            leads[classes[w]] -= ahead[w]
            left, right = follows[:CLASSES], leads[:CLASSES]
            gain = ((grow(left + after[w]) - grow(left)).sum(axis=1) + (grow(right + ahead[w]) - grow(right)).sum(axis=1)
                    - grow(left.sum(axis=1) + after[w].sum()) + grow(left.sum(axis=1))
                    - grow(right.sum(axis=1) + ahead[w].sum()) + grow(right.sum(axis=1)))
            classes[w] = gain.argmax()
            follows[classes[w]] += after[w]
            leads[classes[w]] += ahead[w]
    after, _ = count(classes)
    follows = np.zeros((CLASSES + 1, CLASSES + 1))
    np.add.at(follows, classes, after)
    return classes, follows.T


def _rare_classes(packs: DataFrame, frequent: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``word, class``: the class that best fits the neighbours of each other word, over all packs.

    A context is the class before a word together with the class after it. Fits are
    whole numbers, so their sums do not depend on how the texts are split into packs.
    """
    share = np.log((counts + 1) / (counts + 1).sum(axis=1, keepdims=True))
    prior = np.log((counts.sum(axis=0) + 1) / (counts.sum() + len(counts)))
    contexts = (CLASSES + 1) * (CLASSES + 2)  # the last class after a word stands for another rare word
    fits = np.stack([((share[:, c] - prior[c])[:, None] + np.append(share[c] - prior, 0.0)[None, :]).ravel() for c in range(CLASSES)])
    fits = np.rint(fits * (1 << 20))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            place = _look_up(row["words"], frequent)
            pack = _pack(row)
            tokens, before, learned = pack.sequence(np.where(place >= 0, classes[place] if len(classes) else 0, UNKNOWN))
            following = np.append(tokens[1:], CLASSES)
            following[following == UNKNOWN] = CLASSES + 1
            at = np.flatnonzero((tokens == UNKNOWN) & learned)
            word = np.delete(np.arange(len(tokens)), np.cumsum(pack.sizes + 1) - 1)
            code = pack.codes[np.searchsorted(word, at)].astype(np.int64)
            code, context = np.divmod(np.sort(code * contexts + before[at] * (CLASSES + 2) + following[at]), contexts)
            first = np.flatnonzero(np.diff(code, prepend=-1))
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(code)), pa.int32()), pa.array(context, pa.int16()))
            yield pa.record_batch([pa.array(row["words"][code[first]]), lists], ["word", "contexts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, context = batch.num_rows, batch["contexts"].flatten().to_numpy()
            word = np.repeat(np.arange(size), batch["contexts"].value_lengths().to_numpy())
            best, chosen = np.full(size, -np.inf), np.zeros(size, dtype=np.int32)
            for c in range(CLASSES):
                total = np.bincount(word, weights=fits[c][context], minlength=size)
                chosen, best = np.where(total > best, np.int32(c), chosen), np.maximum(total, best)
            yield pa.record_batch([batch["word"], pa.array(chosen)], ["word", "class"])

    found = packs.select("codes", "sizes", "held", "words").mapInArrow(neighbours, "word long, contexts array<short>")
    return (found.repartition("word").groupBy("word").agg(F.flatten(F.collect_list("contexts")).alias("contexts"))
            .mapInArrow(choose, "word long, class int"))


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of every text: ``score`` by word classes and ``base_score`` by smoothed word counts.

    Learns from the texts outside ``held_out``. Tokens are the words and one end per
    text; ``n_known`` of ``n_tokens`` occur in the ``train_tokens`` learned from. Words
    never learned share one place in every class. Null texts count as empty, a null
    ``held_out`` as false; repeated rows and null keys each give a row.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "class_lm")
    packs = work.keep(tokenised(docs, held_out, key, text).withColumn("pack", F.monotonically_increasing_id()), "packs", "zstd")
    words = work.keep(packs.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.*").filter("counts > 0")
                      .groupBy(F.col("words").alias("word")).agg(F.sum("counts").alias("n")), "words")
    ends = packs.select(F.sum(F.size(F.filter("held", lambda h: ~h)))).first()[0] or 0
    tokens, types = words.select(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, types = tokens + ends, types + (ends > 0)

    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = top["word"].to_numpy().astype(np.int64)
    order = np.argsort(frequent)
    frequent = frequent[order]
    classes, counts = exchange(packs, frequent)
    core = spark.createDataFrame(pa.table({"word": frequent, "core": classes.astype(np.int32)}))
    rare = _rare_classes(packs, frequent, classes, counts)
    known = work.keep(words.join(F.broadcast(core), "word", "left").join(rare, "word", "left")
                      .select("word", "n", F.coalesce("core", "class", F.lit(0)).alias("class")), "known")
    sizes = np.zeros((2, CLASSES + 1))
    for row in known.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        sizes[:, row["class"]] = row["n"], row["types"]
    sizes[:, CLASSES] = ends, 0  # the end of a text is its own only word

    found = (packs.select("pack", F.posexplode("words").alias("at", "word")).join(known, "word")
             .groupBy("pack").agg(F.collect_list(F.struct("at", "n", "class")).alias("found"))
             .select("pack", "found.at", "found.n", "found.class"))
    packs = work.keep(packs.drop("words", "counts").join(found, "pack", "left"), "scored_packs", "zstd")
    work.drop("packs")

    def spread(row: dict, pack: Pack) -> tuple[np.ndarray, np.ndarray]:
        size = int(pack.codes.max(initial=-1)) + 1
        times, of = np.zeros(size, dtype=np.int64), np.full(size, UNKNOWN)
        if row["at"] is not None:
            times[row["at"]], of[row["at"]] = row["n"], row["class"]
        return times, of

    def transitions(row: dict) -> np.ndarray:
        whole, total = _pack(row), np.zeros((CLASSES + 1) ** 2, dtype=np.int64)
        _, of = spread(row, whole)
        for pack in whole.parts():
            now, before, learned = pack.sequence(of)
            kept = learned & (now >= 0)
            total += np.bincount(before[kept] * (CLASSES + 1) + now[kept], minlength=len(total))
        return total

    columns = ["codes", "sizes", "held", "at", "n", "class"]
    moves = _summed(packs, columns, (CLASSES + 1) ** 2, transitions).reshape(CLASSES + 1, CLASSES + 1)
    marginal = (moves.sum(axis=0) + 1) / (moves.sum() + CLASSES + 1)
    step = (moves + (CLASSES + 1) * marginal) / (moves.sum(axis=1, keepdims=True) + CLASSES + 1)
    room = sizes.sum(axis=0) + 1
    new_word = np.log10(step @ (1 / room))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            whole, first = _pack(row), 0
            times, of = spread(row, whole)
            for pack in whole.parts():
                now, before, _ = pack.sequence(of)
                is_end = now == CLASSES
                n = np.full(len(now), ends)
                n[~is_end] = times[pack.codes]
                own = np.where(now == UNKNOWN, new_word[before], np.log10(step[before, now] * (n + 1) / room[now]))
                base = np.log10((n + 1) / (tokens + types + 1))
                start = np.cumsum(pack.sizes + 1) - pack.sizes - 1
                last = first + len(pack.sizes)
                yield pa.record_batch(
                    [pa.array(row["keys"][first:last], key_type), pa.array(pack.held), pa.array(pack.sizes + 1),
                     *[pa.array(np.add.reduceat(x, start)) for x in ((n > 0).astype(np.int64), base, own)]],
                    [key, "held_out", "n_tokens", "n_known", "base_score", "score"])
                first = last

    kind = docs.schema[key].dataType
    key_type = pa.int64() if kind.simpleString() == "bigint" else pa.int32() if kind.simpleString() == "int" else pa.string()
    result = packs.select("keys", *columns).mapInArrow(
        scored, f"{key} {kind.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return result.select(key, "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored by a model that has not seen one in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), held_out)
