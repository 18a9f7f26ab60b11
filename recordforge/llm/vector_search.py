"""Nearest vectors by inner product, found without finishing most of the products.

Vectors lie in lists around centres, and a query looks only into the lists whose centres
suit it best. Within a list, the first columns of all vectors are compared first. A random
rotation, applied to vectors and queries alike, spreads every inner product evenly over the
columns, whatever directions the vectors share: a share of the columns holds that share of
the product, give or take a spread known from the lengths of the two vectors. A candidate
whose first columns stay more than ``CAUTION`` times that spread below what one of the best
would have there is abandoned; the others go on with the next block of columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordforge.session import Workspace

SAMPLE = 16384
RECALL = 0.96
CAUTION = 3.0
BLOCK_COLUMNS = 16
FIRST_ROWS = 1024
ROWS = 4096
QUERIES = 1024
SEGMENT_ROWS = 1 << 19
FEW = 0.02  # share of pairs below which they go on one by one, not as a whole matrix


class Index(NamedTuple):
    """``centres`` of the lists, how many lists a query ``probes``, and the ``rotation`` of all vectors."""
    centres: np.ndarray
    probes: int
    rotation: np.ndarray


def fit_index(sample: np.ndarray, neighbours: int, recall: float = RECALL, queries: np.ndarray | None = None) -> Index:
    """Lists for vectors like those of ``sample``, and as many probes as find ``recall`` of the neighbours within it.

    The neighbours are those of ``queries``, or of some of the sample itself.
    """
    dice = np.random.default_rng(11)
    rows = sample.astype(np.float64)
    n, width = rows.shape
    centres = rows[dice.choice(n, max(1, round(n ** 0.5)), replace=False)]
    for _ in range(10):
        own = _nearest_centre(rows, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    own = _nearest_centre(rows, centres)
    asked = sample[dice.choice(n, min(n, QUERIES), replace=False)] if queries is None else queries
    places = {row.tobytes(): i for i, row in enumerate(sample)}
    selves = [(i, places[row.tobytes()]) for i, row in enumerate(asked) if row.tobytes() in places]
    asked = asked.astype(np.float64)
    products = asked @ rows.T
    for i, own_row in selves:
        products[i, own_row] = -np.inf
    best = np.argsort(-products, axis=1)[:, :max(1, min(neighbours, n - 1))]
    turn = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)  # when each list is looked into
    needed = np.sort(np.take_along_axis(turn, own[best], axis=1), axis=None)
    probes = int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1
    return Index(centres, probes, np.linalg.qr(dice.standard_normal((width, width)))[0])


def _nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(rows @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _probed(index: Index, queries: np.ndarray) -> np.ndarray:
    """For each query and list, whether the query looks into the list."""
    products = queries.astype(np.float64) @ index.centres.T
    chosen = np.zeros(products.shape, dtype=bool)
    np.put_along_axis(chosen, np.argsort(-products, axis=1, kind="stable")[:, :index.probes], True, axis=1)
    return chosen


class Segment:
    """Vectors of one or more lists, rotated, with their lengths."""

    def __init__(self, index: Index, vectors: np.ndarray, lists: np.ndarray, keys: list[list[int]]):
        # The vectors compared first, in full, come from all over the segment.
        step = max(1, len(vectors) // FIRST_ROWS)
        first = np.arange(len(vectors)) % step == 0
        order = np.lexsort((lists, ~first))
        self.index, self.vectors, self.lists, self.first = index, vectors[order], lists[order], int(first.sum())
        self.rotated, self.lengths = _rotate(index, self.vectors)
        self.keys = [keys[i] for i in order]
        self.smallest = np.array([own[0] for own in self.keys], dtype=np.int64)

    def nearest(self, queries: np.ndarray, k: int) -> Iterator[tuple[list[float], list[int]]]:
        """Scores and keys of the best ``k`` found for each query, best first, equal scores by key."""
        probed = _probed(self.index, queries)
        rotated, lengths = _rotate(self.index, queries)
        exact = lambda i, j: np.einsum("ij,ij->i", self.vectors[i].astype(np.float64), queries[j].astype(np.float64))
        products = self.rotated[:self.first] @ rotated.T
        if self.first > k:
            bar = np.partition(products, self.first - k, axis=0)[self.first - k]
            i, j = np.nonzero(products >= bar - 1e-4 * np.abs(bar) - 1e-6)
        else:
            i, j = (part.ravel() for part in np.indices(products.shape))
        best = self._best(i, j, exact(i, j), k)
        at = self.first
        while at < len(self.lists):
            end = min(at + ROWS, int(np.searchsorted(self.lists[self.first:], self.lists[at], side="right")) + self.first)
            ask = np.flatnonzero(probed[:, self.lists[at]])
            if len(ask):
                i, j = self._survivors(slice(at, end), rotated[ask], lengths[ask], _bars(best, len(queries), k)[ask])
                if len(i):
                    i, j = i + at, ask[j]
                    best = self._best(*(np.concatenate(pair) for pair in zip(best, (i, j, exact(i, j)))), k)
            at = end
        bounds = np.searchsorted(best[1], np.arange(len(queries) + 1))
        for low, high in zip(bounds[:-1], bounds[1:]):
            found = sorted((-score, key) for row, score in zip(best[0][low:high].tolist(), best[2][low:high].tolist()) for key in self.keys[row])[:k]
            yield [-score for score, _ in found], [key for _, key in found]

    def _best(self, i: np.ndarray, j: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``k`` rows of each query, by query."""
        order = np.lexsort((self.smallest[i], -scores, j))
        i, j, scores = i[order], j[order], scores[order]
        kept = np.arange(len(j)) - np.searchsorted(j, j) < k
        return i[kept], j[kept], scores[kept]

    def _survivors(self, rows: slice, queries: np.ndarray, lengths: np.ndarray, bars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and query that no block of columns ruled out."""
        vectors, own, bars = self.rotated[rows], self.lengths[rows], bars.astype(np.float32)
        width = vectors.shape[1]
        sums, i, j = np.zeros((len(vectors), len(queries)), dtype=np.float32), None, None
        for start in range(0, width, BLOCK_COLUMNS):
            columns = slice(start, start + BLOCK_COLUMNS)
            share = min(1.0, (start + BLOCK_COLUMNS) / width)
            spread = np.float32(CAUTION * (share * (1 - share) / width) ** 0.5)
            if i is None:
                sums += vectors[:, columns] @ queries[:, columns].T
                kept = sums >= np.float32(share) * bars - spread * np.hypot(own[:, None] * lengths, bars) if share < 1 else sums >= bars
                if share == 1 or np.count_nonzero(kept) < FEW * kept.size:
                    i, j = np.nonzero(kept)
                    sums = sums[i, j]
            else:
                sums = sums + np.einsum("ij,ij->i", vectors[i, columns], queries[j, columns])
                kept = sums >= (share * bars[j] - spread * np.hypot(own[i] * lengths[j], bars[j]) if share < 1 else bars[j])
                i, j, sums = i[kept], j[kept], sums[kept]
        return i, j


def _bars(best: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, k: int) -> np.ndarray:
    """The score that each query's next candidate has to reach, a little lower to allow for rounding."""
    ends = np.searchsorted(best[1], np.arange(n), side="right")
    full = ends - np.searchsorted(best[1], np.arange(n)) >= k
    bars = np.where(full, best[2][np.maximum(ends - 1, 0)], -np.inf)
    return np.where(full, bars - 1e-4 * np.abs(bars) - 1e-6, bars)


def _rotate(index: Index, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rotated rows, and their lengths."""
    rotated = (rows @ index.rotation).astype(np.float32)
    return rotated, np.linalg.norm(rotated, axis=1)


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``key, vector`` of the rows that have both, without null or non-finite components, not zero, and of the usual length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0)).select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    usual = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return usable.filter(F.size("vector") == (usual["width"] if usual else 0))


def nearest_vectors(rows: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 20, sample: int = SAMPLE,
                    recall: float = RECALL, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``query_id, rank, key, score``: for each row that meets ``is_query``, the ``k`` other rows with the largest inner product found.

    The lists are fitted on ``sample`` vectors, those with the smallest hashes; every vector is
    in a list. A query looks into as many lists as find the share ``recall`` of the neighbours that up to
    ``QUERIES`` of the queries have within that sample; in a larger table the neighbours are nearer and the share found is higher. Scores are
    exact inner products in double precision, equal ones in order of the key. With ``k`` other rows or fewer, all are returned.

    Equal vectors are compared once; of each the smallest ``k`` + 1 keys can matter. Null, zero and non-finite
    vectors and those not as long as most take no part. A repeated key is one row for each of its different vectors.
    """
    spark = rows.sparkSession
    work = Workspace(spark, "vectors")
    usable = usable_vectors(rows, key, vector)
    by_key = Window.partitionBy("vector").orderBy("key")
    distinct = work.keep(usable.withColumn("_rank", F.dense_rank().over(by_key)).filter(F.col("_rank") <= k + 1)
                         .groupBy("vector").agg(F.array_sort(F.collect_set("key")).alias("keys")), "distinct")
    queries = usable.join(rows.filter(is_query).select(F.col(key).alias("key")).distinct(), "key", "left_semi").distinct()
    asked = work.keep(queries.groupBy("vector").agg(F.min("key").alias("query")), "queries")
    fitted_on = _matrix(distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(sample).toArrow()["vector"].combine_chunks())
    typical = asked.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(QUERIES).toArrow()["vector"].combine_chunks()
    if not len(typical):
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    index = fit_index(fitted_on, k, recall, _matrix(typical))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _nearest_centre(_matrix(batch["vector"]), index.centres) if len(batch) else np.empty(0)
            yield batch.append_column("list", pa.array(own, pa.int32()))

    element = distinct.schema["vector"].dataType.simpleString()
    listed = work.keep(distinct.mapInArrow(assign, f"vector {element}, keys array<long>, list int"), "lists")
    sizes = np.zeros(len(index.centres), dtype=np.int64)
    for own, n in listed.groupBy("list").count().collect():  # one row a list
        sizes[own] = n
    # The lists lie one behind the other, cut into segments; a large list has parts in several.
    starts, parallel = np.concatenate(([0], np.cumsum(sizes))), spark.sparkContext.defaultParallelism
    length = min(segment_rows, -(-int(starts[-1]) // parallel))
    places = spark.createDataFrame([(i, int(starts[i]), int(n)) for i, n in enumerate(sizes) if n], "list int, start long, size long")
    place = F.expr(f"(start + pmod(xxhash64(keys[0]), size)) div {length}")
    stored = listed.join(F.broadcast(places), "list").select(place.alias("segment"), "vector", "keys", "list")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = _probed(index, _matrix(batch["vector"])) if len(batch) else []
            segments = [sorted({s for i in np.flatnonzero(own & (sizes > 0)) for s in range(starts[i] // length, (starts[i + 1] - 1) // length + 1)}) for own in chosen]
            yield pa.record_batch([batch["vector"], batch["query"], pa.array(segments, pa.list_(pa.int64()))], ["vector", "query", "segments"])

    sent = asked.mapInArrow(route, f"vector {element}, query long, segments array<long>").select(
        F.explode("segments").alias("segment"), "vector", F.array("query").alias("keys"), F.lit(None).cast("int").alias("list"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, segment = None, [], None
        for batch in batches:
            numbers, is_stored = batch["segment"].to_numpy(), batch["list"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(is_stored) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)]):
                if low == high:
                    continue
                rows_ = batch.slice(low, high - low)
                if numbers[low] != number:
                    number, parts, segment = numbers[low], [], None
                if is_stored[low]:
                    parts.append((_matrix(rows_["vector"]), rows_["list"].to_numpy(), rows_["keys"].to_pylist()))
                    continue
                if segment is None and parts:
                    segment = Segment(index, np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), [own for p in parts for own in p[2]])
                    parts = []
                for at in range(0, len(rows_) if segment else 0, QUERIES):
                    part = rows_.slice(at, QUERIES)
                    found = list(segment.nearest(_matrix(part["vector"]), k + 1))
                    yield pa.record_batch([part["keys"].flatten(), pa.array([s for s, _ in found], pa.list_(pa.float64())),
                                           pa.array([own for _, own in found], pa.list_(pa.int64()))], ["query", "score", "key"])

    in_order = stored.unionByName(sent).repartition(-(-int(starts[-1]) // length), "segment").sortWithinPartitions("segment", F.col("list").isNull(), "list")
    found = in_order.mapInArrow(scan, "query long, score array<double>, key array<long>").select("query", F.explode(F.arrays_zip("score", "key")).alias("f"))
    best = Window.partitionBy("query").orderBy(F.desc("f.score"), "f.key")
    nearest = (found.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") <= k + 1)
               .groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("f.score")).alias("s"), F.col("f.key").alias("key")))).alias("found")))
    members = queries.join(asked, "vector").select("query", F.col("key").alias("query_id"))
    others = F.slice(F.filter("found", lambda f: f["key"] != F.col("query_id")), 1, k)
    return (members.join(nearest, "query").select("query_id", F.posexplode(others))
            .select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.key").alias(key), (-F.col("col.s")).alias("score")))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
