import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordforge.llm.vector_search import Segment, _nearest_centre, embedding_neighbours, fit_index, nearest_vectors


def plain(vectors, asked, k):
    """All products, in double precision."""
    keys = np.array([key for key, _ in vectors])
    rows = np.array([v for _, v in vectors], dtype=np.float32).astype(np.float64)
    out = {}
    for i in np.flatnonzero([asked(int(key)) for key in keys]):
        scores = rows @ rows[i]
        order = [j for j in np.lexsort((keys, -np.round(scores, 12))) if keys[j] != keys[i]][:k]
        out[int(keys[i])] = [(int(keys[j]), scores[j]) for j in order]
    return out


def answers(found, key="vec_id"):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r[key], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_odd_vectors_copies_and_small_tables(spark):
    dice = np.random.default_rng(3)
    rows = [(i, dice.normal(size=8).tolist()) for i in range(12)] + [(100 + i, [1.0] * 8) for i in range(40)]
    odd = [(200, None), (220, []), (240, [0.0] * 8), (260, [float("nan")] + [1.0] * 7), (280, [None] + [1.0] * 7), (300, [1.0] * 9), (320, [float("inf")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>").selectExpr("*", "1 AS key", "2 AS list")
    for k in (5, 60):
        got, want = answers(nearest_vectors(table, F.col("vec_id") % 10 == 0, k=k, recall=1.0, segment_rows=7)), plain(rows, lambda key: key % 10 == 0, k)
        assert {q: [key for key, _ in own] for q, own in got.items()} == {q: [key for key, _ in own] for q, own in want.items()}
        assert all(np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=0, atol=1e-12) for q in want)
    assert nearest_vectors(table.filter("vec_id >= 200"), F.lit(True)).filter("query_id <> 300").count() == 0
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_finds_nine_in_ten_neighbours(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got, want = answers(embedding_neighbours(spark, tables)), plain(rows, lambda key: key % 20 == 0, 20)
    assert got.keys() == want.keys() and all(len(own) == 20 for own in got.values())
    hits = [len({key for key, _ in got[q]} & {key for key, _ in want[q]}) for q in want]
    assert np.mean(hits) / 20 >= 0.9


@pytest.mark.parametrize("shared", [0.0, 2.0])
def test_finds_neighbours_that_share_a_direction(shared):
    rows = (np.random.default_rng(5).normal(size=(12000, 64)) + shared).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    index = fit_index(rows[:4096], 20)
    segment = Segment(index, rows, _nearest_centre(rows, index.centres), [[i] for i in range(len(rows))])
    want = np.argsort(-(rows[:200].astype(np.float64) @ rows.T.astype(np.float64)), axis=1)[:, :21]
    hits = [len(set(keys) & set(own)) for (_, keys), own in zip(segment.nearest(rows[:200], 21), want.tolist())]
    assert np.mean(hits) / 21 >= 0.93
