"""Near-duplicate texts: groups linked by the Jaccard similarity of their word n-grams.

Every text is the set of its distinct n-grams. All sets share one global order,
n-grams that are common in the corpus last. Two sets as similar as asked for
must share one of their first n-grams, which finds the candidates. Candidates
of one set are stored in a prefix tree and compared in a single traversal:
sets that start alike share the overlap counted so far, and a branch is left
as soon as its remaining n-grams cannot reach the needed overlap.

Within a crowd of near copies not all pairs are compared. Each set is first
compared with one leader, the set of lowest id on most of its first n-grams;
after grouping, only pairs across different groups remain to be compared. So
no link that would join two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordforge.llm.bloom import bloom_filter, may_contain
from recordforge.llm.words import mix, shingle_hashes, slices, text_words
from recordforge.operators.components import connected_components
from recordforge.session import Workspace

WIDTH = 5
PERCENT = 75
COMMON = 1 << 17  # n-grams ordered last; their choice affects speed only
COMMON_IN_TASK = 8
BLOCK_SETS = 256  # sets of a crowd that are compared in one task
GRAM_BYTES = 5  # of a hash, kept for comparing two sets


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a batch: index of the first text, all distinct n-grams by text and hash, and each text's offset."""
    for first, run in slices(batch["text"]):
        grams, owner = shingle_hashes(*text_words(run), width)
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        yield first, grams[new], np.searchsorted(owner[new], np.arange(len(run) + 1))


def _set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per set; empty sets have 0."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)))
    size = np.diff(bounds)
    return np.where(size > 0, mix(total[bounds[1:]] - total[bounds[:-1]] + size.astype(np.uint64)), np.uint64(0))


def _keys(docs: DataFrame, width: int) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, bounds in _sets(batch, width):
                yield pa.record_batch([batch["key"].slice(first, len(bounds) - 1), pa.array(np.diff(bounds)),
                                       pa.array(_set_ids(grams, bounds).view(np.int64))], ["key", "size", "set_id"])

    return docs.mapInArrow(keys, f"key {docs.schema['key'].dataType.simpleString()}, size long, set_id long")


def _common_grams(docs: DataFrame, width: int) -> np.ndarray:
    """The ``COMMON`` n-grams found in most texts, counted where a task sees them often."""
    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [grams for _, grams, _ in _sets(batch, width)]
            grams, counts = np.unique(np.concatenate(kept) if kept else np.empty(0, dtype=np.uint64), return_counts=True)
            often = counts >= COMMON_IN_TASK
            yield pa.record_batch([pa.array(grams[often].view(np.int64)), pa.array(counts[often])], ["gram", "n"])

    found = (docs.mapInArrow(common, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "gram").limit(COMMON).toArrow())
    return np.sort(found["gram"].to_numpy().astype(np.int64).view(np.uint64))


def _is_in(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    if not len(sorted_set):
        return np.zeros(len(values), dtype=bool)
    return sorted_set[np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)] == values


def _first_grams(docs: DataFrame, common: np.ndarray, width: int, percent: int) -> DataFrame:
    """``gram, set_id, size``: for each set the n-grams of which similar sets must share one.

    A similar set holds at least ``percent`` of this one's n-grams, so it cannot miss
    all of the first ones when one more than the rest is taken. Copies within a task count once.
    """
    def first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, grams, bounds in _sets(batch, width):
                ids, size = _set_ids(grams, bounds), np.diff(bounds)
                fresh = np.array([size[i] > 0 and not (s in seen or seen.add(s)) for i, s in enumerate(ids.tolist())], dtype=bool)
                owner = np.repeat(np.arange(len(size)), size)
                order = np.lexsort((_is_in(grams, common), owner))  # stable: by hash within common and others
                grams = grams[order]
                kept = fresh[owner] & (np.arange(len(grams)) - bounds[owner] <= size[owner] - -(-size[owner] * percent // 100))
                yield pa.record_batch([pa.array(grams[kept].view(np.int64)), pa.array(ids[owner[kept]].view(np.int64)),
                                       pa.array(size[owner[kept]].astype(np.int32))], ["gram", "set_id", "size"])

    return docs.mapInArrow(first_grams, "gram long, set_id long, size int")


def _grams_of(docs: DataFrame, wanted: np.ndarray, width: int) -> DataFrame:
    """``set_id, grams`` of the sets that a filter lets through; copies within a task count once."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, grams, bounds in _sets(batch, width):
                ids = _set_ids(grams, bounds)
                rows = [i for i in np.flatnonzero(may_contain(wanted, ids) & (np.diff(bounds) > 0))
                        if not (ids[i] in seen or seen.add(ids[i]))]
                yield pa.record_batch([pa.array(ids[rows].view(np.int64)),
                                       pa.array([pack(grams[bounds[i]:bounds[i + 1]]) for i in rows], pa.binary())],
                                      ["set_id", "grams"])

    return docs.mapInArrow(packed, "set_id long, grams binary")


def pack(grams: np.ndarray) -> bytes:
    """Ordered hashes as the leading ``GRAM_BYTES`` of each; packed sets sort like the hashes themselves."""
    return grams.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    grams = np.zeros((len(packed) // GRAM_BYTES, 8), dtype=np.uint8)
    grams[:, :GRAM_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, GRAM_BYTES)
    return grams.view(">u8").ravel().astype(np.uint64)


def similar_in_tree(probe: bytes, sets: list[bytes], percent: int = PERCENT) -> list[bool]:
    """Which ``sets`` reach the similarity with ``probe``; all are packed n-grams.

    The sets in order of their bytes are the leaves of a prefix tree from left to
    right. The overlap at each depth of the last path is kept, so the next set
    starts where its path branches off, or is skipped with a branch already left.
    """
    target = _unpack(probe)
    needed = lambda size: -(-percent * (len(target) + size) // (100 + percent))
    out, path, overlap, left_at = [False] * len(sets), np.empty(0, dtype=np.uint64), np.zeros(1, dtype=np.int64), None
    for i in sorted(range(len(sets)), key=sets.__getitem__):
        own = _unpack(sets[i])
        short = min(len(path), len(own))
        differs = np.flatnonzero(path[:short] != own[:short])
        depth = int(differs[0]) if len(differs) else short
        if left_at is not None and depth >= left_at:
            continue
        at = np.searchsorted(target, own[depth:])
        hits = target[np.minimum(at, len(target) - 1)] == own[depth:]
        overlap, path = np.concatenate((overlap[:depth + 1], overlap[depth] + np.cumsum(hits))), own
        out[i] = bool(overlap[-1] >= needed(len(own)))
        # At best, a set of this branch goes on with all that the probe has left and nothing else.
        rest = len(target) - at - hits
        hopeless = np.flatnonzero(overlap[depth + 1:] + rest < needed(np.arange(depth + 1, len(own) + 1) + rest))
        left_at = depth + int(hopeless[0]) + 1 if len(hopeless) else None
    return out


def _enough(shared: str, size: str, other: str, percent: int):
    """Whether two sets are near enough in size, and share enough of their first n-grams, to be similar.

    Similar sets of these sizes share ``overlap`` n-grams. The first of them stand early
    in both sets: all but those that fit behind the first n-grams of the larger set.
    """
    overlap = F.ceil(percent * (F.col(size) + F.col(other)) / (100 + percent))
    alike = 100 * F.least(size, other) >= percent * F.greatest(size, other)
    return alike & (F.col(shared) > overlap - F.ceil(percent * F.greatest(size, other) / 100))


def _grouped(links: DataFrame) -> DataFrame:
    """``id, label`` of all linked sets."""
    return connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")), links)


def spanning_links(links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of the links that connect what the ones before them left apart."""
    root: dict[int, int] = {}

    def find(one: int) -> int:
        while root.setdefault(one, one) != one:
            root[one] = one = root[root[one]]
        return one

    kept = []
    for a, b in links:
        one, two = find(a), find(b)
        if one != two:
            root[two] = one
            kept.append((a, b))
    return kept


def _similar(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``src, dst`` that connect the pairs ``a, b`` whose similarity reaches ``percent``.

    Sets that are compared with each other mostly share their smallest partner. They meet
    in the task named by it, so a set travels once for all its pairs there, and crowds are
    split by hash into blocks of about ``BLOCK_SETS`` sets. A task passes on fewer links than it has sets.
    """
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    homes = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("home"))
    crowds = homes.groupBy("home").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    homes = homes.join(crowds, "home").select("a", F.struct("home", F.pmod(F.xxhash64("a"), "blocks").alias("block")).alias("home"))
    met = (pairs.join(homes, "a").withColumnRenamed("home", "home_a")
           .join(homes.select(F.col("a").alias("b"), F.col("home").alias("home_b")), "b")
           .withColumn("task", F.xxhash64("home_a", "home_b")).select("task", "a", "b"))
    members = met.select(F.col("task").alias("place"), F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = bloom_filter(members, "set_id")
    sets = members.join(_grams_of(texts, wanted, width).dropDuplicates(["set_id"]), "set_id").select("place", "set_id", "grams")

    def compare(asked: pa.Table, present: pa.Table) -> pa.Table:
        packed = dict(zip(present["set_id"].to_pylist(), present["grams"].to_pylist()))
        partners: dict[int, list[int]] = {}
        for a, b in zip(asked["a"].to_pylist(), asked["b"].to_pylist()):
            partners.setdefault(a, []).append(b)
        found = spanning_links((a, b) for a, others in partners.items()
                               for b, similar in zip(others, similar_in_tree(packed[a], [packed[b] for b in others], percent)) if similar)
        return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})

    return met.groupBy("task").cogroup(sets.groupBy("place")).applyInArrow(compare, "src long, dst long")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH,
                   percent: int = PERCENT) -> DataFrame:
    """``key, n_shingles, component_id`` of every row.

    ``n_shingles`` counts the distinct runs of ``width`` words; a shorter text is one
    run. Two texts are linked if their shared n-grams are at least ``percent`` of all
    that either has, and ``component_id`` is the smallest key reachable over links.
    Null, empty and wordless texts have no n-grams and are linked with nothing.
    Repeated rows each give a row; null keys never name a component unless it has no other.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    work = Workspace(docs.sparkSession, "jaccard")
    keys = work.keep(_keys(texts, width), "keys")
    shared = Window.partitionBy("gram")
    candidates = work.keep(
        _first_grams(texts, _common_grams(texts, width), width, percent)
        .withColumn("leader", F.min(F.struct("set_id", "size")).over(shared)).withColumn("last", F.max("set_id").over(shared))
        .filter(F.col("leader.set_id") != F.col("last")).drop("last").distinct(), "candidates")

    led = (candidates.filter(F.col("set_id") != F.col("leader.set_id"))
           .groupBy("set_id", "size", "leader").agg(F.count("*").alias("n"))
           .filter(_enough("n", "size", "leader.size", percent))
           .filter(400 * F.col("n") > (100 - percent) * 3 * F.col("size"))  # three in four first n-grams; the rest comes later
           .groupBy("set_id").agg(F.max(F.struct("n", "leader.set_id"))["set_id"].alias("a")))
    links = work.keep(_similar(texts, work.keep(led.select("a", F.col("set_id").alias("b")), "led"), width, percent), "links")
    groups = work.keep(_grouped(links), "groups")

    labelled = (candidates.drop("leader").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
                .withColumn("label", F.coalesce("label", "set_id")))
    open_ = work.keep(
        labelled.withColumn("low", F.min("label").over(shared)).withColumn("high", F.max("label").over(shared))
        .filter("low != high").drop("low", "high"), "open")
    one, two = (open_.select("gram", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "size", "label")]) for side in "ab")
    across = (one.join(two, "gram").filter("label_a < label_b").groupBy("set_id_a", "size_a", "set_id_b", "size_b")
              .agg(F.count("*").alias("n")).filter(_enough("n", "size_a", "size_b", percent))
              .select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")))
    late = work.keep(_similar(texts, work.keep(across, "across"), width, percent), "late_links")
    if not late.isEmpty():
        groups = work.keep(_grouped(links.unionByName(late)), "all_groups")
    for table in ("candidates", "open"):
        work.drop(table)

    labelled = keys.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    labelled = work.keep(labelled, "labelled")
    smallest = labelled.filter("size > 0").groupBy("label").agg(F.min("key").alias("component_id"))
    return labelled.join(smallest, "label", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
