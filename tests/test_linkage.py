from itertools import combinations

import pytest

from recordforge.functions.similarity import gestalt_score
from recordforge.operators import linkage as L

SITE = ("1 MAIN STREET", "BOSTON", "02101")


@pytest.mark.parametrize("bucket", [4, 256])
def test_all_similar_pairs_are_found_in_buckets_of_any_size(spark, monkeypatch, bucket):
    monkeypatch.setattr(L, "COMPARED_VALUES", bucket)
    names = ["", "A", "É CAFÉ", "CAFÉ É", "JOES PIZZA", "JOE PIZZA", "PIZZA JOE", "CITY BANK", "CITI BANK", "BANK OF THE CITY", "NAIL BAR", "NAIL BAR 2"]
    values = spark.createDataFrame([(n, *SITE) for n in [*names, names[4]]], "ENTITY string, ADDRESS string, CITY string, ZIPCODE string")
    for threshold in (0, 70):
        got = sorted((r["A"], r["B"], r["SCORE"]) for r in L.similar_value_pairs(values, L.SITE, "ENTITY", threshold).collect())
        scored = [(a, b, gestalt_score(a, b)) for a, b in combinations(sorted(names), 2)]
        assert got == [pair for pair in scored if pair[2] >= threshold]


@pytest.mark.parametrize("bucket", [16, 256])
def test_a_crowd_of_like_names_is_connected_by_few_links(spark, monkeypatch, bucket):
    monkeypatch.setattr(L, "COMPARED_VALUES", bucket)
    names = [f"GENERAL HOSPITAL WARD {n}" for n in range(100)] + ["ZOO"]
    values = spark.createDataFrame([(n, *SITE, i) for i, n in enumerate(names)], "ENTITY string, ADDRESS string, CITY string, ZIPCODE string, vid long")
    links = [tuple(r) for r in L.connecting_links(values, L.SITE, "ENTITY", "vid", 70).collect()]
    group = {i: {i} for i in range(101)}
    for a, b in links:
        merged = group[a] | group[b]
        group.update(dict.fromkeys(merged, merged))
    assert group[0] == set(range(100)) and group[100] == {100}
    assert len(links) < 1500  # there are 4,950 similar pairs
