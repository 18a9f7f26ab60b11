"""The gestalt score against its definition, computed here by brute force."""

from hypothesis import given, settings
from hypothesis import strategies as st

from recordforge.functions.similarity import gestalt_score


def _matched(a: str, b: str) -> int:
    """Ratcliff/Obershelp matched length by direct search: longest common substring, earliest in a then b."""
    if not a or not b:
        return 0
    best = (0, 0, 0)
    for i in range(len(a)):
        for j in range(len(b)):
            k = 0
            while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k]:
                k += 1
            if k > best[0]:
                best = (k, i, j)
    k, i, j = best
    if k == 0:
        return 0
    return k + _matched(a[:i], b[:j]) + _matched(a[i + k:], b[j + k:])


def _reference(a, b):
    if a is None or b is None:
        return 0
    if a == b:
        return 100
    return int(round(100 * (2.0 * _matched(a, b) / (len(a) + len(b)))))


def test_documented_values():
    assert gestalt_score("JOES PIZZA", "JOES PIZZERIA") == 87
    assert gestalt_score("ACME", "ACME ") == 89
    assert gestalt_score("OAK BAR", "OAK BAR GRILL") == 70
    assert gestalt_score("ABCDEFGHI", "ABCDEFXYZ") == 67
    assert gestalt_score("ABCDEFGH", "ABCDEXYZ") == 62
    assert gestalt_score("TIDE", "DIET") == 25
    assert gestalt_score("DIET", "TIDE") == 50
    assert gestalt_score(None, "A") == 0
    assert gestalt_score("", "A") == 0
    assert gestalt_score("", "") == 100


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ABC D1", max_size=14), st.text(alphabet="ABC D1", max_size=14))
def test_matches_brute_force(a, b):
    assert gestalt_score(a, b) == _reference(a, b)


def test_long_strings_use_no_junk_heuristic():
    a = "A" * 150 + "B" * 120
    b = "B" * 120 + "A" * 150
    assert gestalt_score(a, b) == _reference(a, b)


def test_udf_equals_python(spark):
    from pyspark.sql import functions as F
    from recordforge.functions.similarity import score
    pairs = [("JOES PIZZA", "JOES PIZZERIA"), ("TIDE", "DIET"), (None, "X"), ("", ""), ("CAFE", "CAFE")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r["s"] for r in df.select(score(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [gestalt_score(a, b) for a, b in pairs]
