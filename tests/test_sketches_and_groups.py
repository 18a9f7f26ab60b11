"""Sketches against exact counts and grouping against union-find."""

from pyspark.sql import functions as F

from recordforge.functions.text import FIELDS
from recordforge.operators import cleaning as C
from recordforge.plans import baseline as BL
from recordforge.plans import corrected as CR
from recordforge.plans import profiling as PR
from recordforge.sources import feeds as S


def test_distinct_estimates_within_five_percent(spark, sf001):
    cleaned = C.basic_clean(S.ingest_sources(spark, sf001))
    est = {(r["FILE_NAME"], r["FIELD"]): r["DISTINCT_APPROX"] for r in PR.approx_distinct_profile(cleaned).collect()}
    for f in FIELDS:
        for row in cleaned.groupBy("FILE_NAME").agg(F.count_distinct(f).alias("n")).collect():
            exact = row["n"]
            assert abs(est[(row["FILE_NAME"], f)] - exact) <= 0.05 * exact


def test_heavy_hitters_match_exact_counts(spark, sf001):
    rows = BL.complete(spark, sf001)
    n = rows.count()
    exact = {r["ENTITY"]: r["c"] for r in rows.groupBy("ENTITY").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["ENTITY"]: r["EST_COUNT"] for r in PR.approx_frequent_names(rows).collect()}
    assert all(name in got for name, c in exact.items() if c >= 0.01 * n)
    assert all(exact[name] >= 0.005 * n and abs(est - exact[name]) <= 0.05 * exact[name] for name, est in got.items())


def test_components_match_union_find_over_links(spark, sf0001):
    from recordforge.operators import linkage as L
    records = CR.corrected_records(CR.corrected_cleaned(spark, sf0001))
    ids = [(r["FILE_NAME"], r["ROW_NO"]) for r in records.select("FILE_NAME", "ROW_NO").collect()]
    edges = [((r[0], r[1]), (r[2], r[3])) for r in L.name_links(records).collect()]
    edges += [((r[0], r[1]), (r[2], r[3])) for r in L.address_links(records).collect()]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    want = {i: (min(members[find(i)]), len(members[find(i)])) for i in ids}
    got = {(r["FILE_NAME"], r["ROW_NO"]): ((r["GROUP_FILE_NAME"], r["GROUP_ROW_NO"]), r["GROUP_SIZE"])
           for r in CR.match_components(records).collect()}
    assert got == want
