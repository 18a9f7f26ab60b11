"""Distributed helpers against straightforward local computations on small made-up tables."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recordforge.operators import components
from recordforge.operators.components import connected_components
from recordforge.operators.numbering import number_rows


def test_numbering_matches_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("HOT" if rnd.random() < 0.4 else f"G{rnd.randint(0, 30)}", rnd.randint(0, 10 ** 6), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v long, i long")
    got = number_rows(df, ["v", "i"], "n", group_cols=["g"], num_partitions=16)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v", "i")))
    assert got.select("i", "n").exceptAll(want.select("i", "n")).count() == 0
    glob = number_rows(df, ["g", "v", "i"], "n", num_partitions=16)
    assert sorted(r["n"] for r in glob.collect()) == list(range(1, 3001))


def _union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in range(n) if find(u) == find(v)) for v in range(n)}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    n = 300
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(220)] + [(i, i + 1) for i in range(100, 160)]
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["label"] for r in connected_components(v, e).collect()}
    assert got == _union_find(n, edges)


def test_grouping_compares_no_labels_by_a_join_of_their_own(spark, monkeypatch):
    vertices = spark.range(40)
    edges = spark.range(39).selectExpr("id + 1 AS src", "id AS dst")
    joins, rounds = [], []
    join, cut = type(vertices).join, components.lineage_cut
    monkeypatch.setattr(type(vertices), "join", lambda self, *a, **k: joins.append(1) or join(self, *a, **k))
    monkeypatch.setattr(components, "lineage_cut", lambda df, name: rounds.append(name) or cut(df, name))
    assert {r["label"] for r in components.connected_components(vertices, edges).collect()} == {0}
    assert len(joins) == 3 * (rounds.count("cc_labels") - 1) + 1


def test_edges_within_places_connect_without_rounds(spark, monkeypatch):
    chains = spark.range(4000).selectExpr("id AS src", "id + 8 AS dst", "id % 8 AS place")
    rounds, cut = [], components.lineage_cut
    monkeypatch.setattr(components, "lineage_cut", lambda df, name: rounds.append(name) or cut(df, name))
    got = components.components_by_place(spark.range(4009), chains, ["place"]).collect()
    assert {r["id"]: r["label"] for r in got} == {i: i % 8 for i in range(4008)} | {4008: 4008}
    assert rounds.count("cc_labels") == 1


@pytest.mark.parametrize("portion", [1, 7, 1 << 20])
def test_components_may_cross_places_and_portions(spark, monkeypatch, portion):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", portion)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        rnd = random.Random(4)
        edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(110)]
        record = "named_struct('file', CAST({0} % 2 AS INT), 'row', IF({0} = 7, NULL, {0}))"
        frame = spark.createDataFrame([(a, b, rnd.randrange(3)) for a, b in edges], "a long, b long, place int").selectExpr(
            record.format("a") + " AS src", record.format("b") + " AS dst", "place")
        vertices = spark.range(200).selectExpr(record.format("id") + " AS id")
        plain = connected_components(vertices, frame).collect()
        assert sorted(map(str, components.components_by_place(vertices, frame, ["place"]).collect())) == sorted(map(str, plain))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
