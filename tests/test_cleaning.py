"""Cleaning rules on hand-made values (made up for the test), baseline and corrected profiles."""

import re

import pytest
from pyspark.sql import functions as F

from recordforge.functions import text as X
from recordforge.operators import cleaning as C

NBSP = "\u00a0"


def _one(spark, value, fn):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(fn(F.col("v")).alias("o")).collect()[0]["o"]


BASELINE_TEXT = [
    (" joe's  cafe ", "JOES CAFE"),
    ("nan", None),
    ("NaN", "NAN"),
    ("  ", ""),
    ("A & B", "A  B"),
    ("Café", "CAF"),
    ("7-Eleven", "7ELEVEN"),
    ("straße", "STRASSE"),
    ("A\tB\nC", "A B C"),
    (f"A{NBSP}B", "AB"),
    (None, None),
]


@pytest.mark.parametrize("raw,expected", BASELINE_TEXT)
def test_basic_clean_text(spark, raw, expected):
    assert _one(spark, raw, lambda c: X.basic_clean_text(X.null_sentinels(c))) == expected


@pytest.mark.parametrize("raw,expected", [("777", "00777"), ("12345-6789", "12345"), ("2134.0", "21340"),
                                          ("--", "00000"), ("", None), ("ab1", "00AB1")])
def test_baseline_zip(spark, raw, expected):
    assert _one(spark, raw, lambda c: X.basic_clean_zip(X.null_sentinels(c))) == expected


@pytest.mark.parametrize("raw,expected", [("777", "00777"), ("12345-6789", "12345"), ("2134.0", "02134"),
                                          ("--", None), ("123456789", "12345"), (" nan ", None)])
def test_corrected_zip(spark, raw, expected):
    assert _one(spark, raw, X.corrected_zip) == expected


ADDRESS_BASELINE = [
    ("12 N MAIN ST STE 4", "12 NORTH MAIN STREET SUITE 4"),
    ("5 ELM RD SUITE200", "5 ELM ROAD SUITE 200"),
    ("5 ELM RD STE200", "5 ELM ROAD STE200"),
    ("9 ST JOHNS AVE", "9 STREET JOHNS AVENUE"),
    ("7 OAKBLVD", "7 OAK BOULEVARD"),
    ("7 BAY BLVDN", "7 BAY BOULEVARD NORTH"),
    ("3 HWY9", "3 HIGHWAY 9"),
    ("3 HWY9A", "3 9A HIGHWAY"),
    ("8 NHWY", "8 NORTH HIGHWAY"),
    ("4 SW LK LN", "4 SOUTH WEST LAKE LANE"),
]


@pytest.mark.parametrize("raw,expected", ADDRESS_BASELINE)
def test_standardize_address_baseline(spark, raw, expected):
    assert _one(spark, raw, X.standardize_address) == expected


@pytest.mark.parametrize("raw,expected", [("5 ELM RD STE200", "5 ELM ROAD SUITE 200"),
                                          ("3 HWY9A", "3 HIGHWAY 9A"), ("3 HWY9", "3 HIGHWAY 9")])
def test_standardize_address_corrected(spark, raw, expected):
    assert _one(spark, raw, X.corrected_address) == expected


ENTITY_BASELINE = [
    ("ACME INC", "ACME "),
    ("ACME INC LLC", "ACME"),
    ("ACME LLC CORP", "ACME"),
    ("ACME INC CO", "ACME INC CO"),
    ("PURE ZINC", "PURE Z"),
    ("ZINC", "ZINC"),
    ("WAL MART STORE", "WALMART"),
    ("HOLIDAY INN EXPRESS 5", "HOLIDAY INN EXPRESS"),
    ("KFC PIZZA HUT", "PIZZA HUT"),
    ("WENDYS 12", "WENDYS 12"),
    ("WENDYS DBA 12", "WENDYS"),
    ("MC DONALDS", "MC DONALDS"),
    ("DARBYS PUB", "ARBYS"),
    ("7ELEVEN", "7ELEVEN"),
    ("FRONTERA PRODUCE CO", "FRONTERA PRODUCEE"),
    ("SUBWAYS END", "SUBWAY"),
]


def _clean_entity_frame(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "ROW_NO long, ENTITY string")
    return {r["ROW_NO"]: r["CLEAN_ENTITY"] for r in C.clean_entity(df).collect()}


def test_clean_entity_baseline(spark):
    got = _clean_entity_frame(spark, [v for v, _ in ENTITY_BASELINE])
    for i, (raw, expected) in enumerate(ENTITY_BASELINE):
        assert got[i] == expected, raw


ENTITY_CORRECTED = [
    ("ACME INC", "ACME"), ("ACME INC LLC", "ACME"), ("ACME LLC CORP", "ACME"), ("ACME INC CO", "ACME"),
    ("PURE ZINC", "PURE ZINC"), ("ZINC", "ZINC"), ("WAL MART STORE", "WALMART"),
    ("HOLIDAY INN EXPRESS 5", "HOLIDAY INN EXPRESS"), ("KFC PIZZA HUT", "PIZZA HUT"), ("WENDYS 12", "WENDYS 12"),
    ("MC DONALDS", "MCDONALDS"), ("DARBYS PUB", "DARBYS PUB"), ("7-Eleven", "7 ELEVEN"), ("INC", "INC"),
    ("FRONTERA PRODUCE", "FRONTERA PRODUCE"), ("Café & Bar", "CAFE BAR"),
]


def test_clean_entity_corrected(spark):
    rows = [(1, i, v, "1 A ST", "TOWN", "00501") for i, (v, _) in enumerate(ENTITY_CORRECTED)]
    df = spark.createDataFrame(rows, "FILE_NAME int, ROW_NO long, ENTITY string, ADDRESS string, CITY string, "
                                     "ZIPCODE string")
    got = {r["ROW_NO"]: r["CLEAN_ENTITY"] for r in C.clean_corrected(df).collect()}
    for i, (raw, expected) in enumerate(ENTITY_CORRECTED):
        assert got[i] == expected, raw


@pytest.mark.parametrize("raw,expected", [("NaN", None), ("  ", None), ("A & B", "A B"), ("Café", "CAFE"),
                                          ("7-Eleven", "7 ELEVEN"), (" joe's  cafe ", "JOES CAFE")])
def test_corrected_text(spark, raw, expected):
    assert _one(spark, raw, X.corrected_text) == expected


def test_quarantine_lists_missing_fields(spark):
    rows = [(1, 1, None, "1 A ST", None, "00501", None, None), (1, 2, "X", "1 A ST", "T", "00501", "1 A ST", "X")]
    df = spark.createDataFrame(rows, "FILE_NAME int, ROW_NO long, ENTITY string, ADDRESS string, CITY string, "
                                     "ZIPCODE string, CLEAN_ADDRESS string, CLEAN_ENTITY string")
    q = C.quarantine_incomplete(df).collect()
    assert len(q) == 1 and q[0]["MISSING"] == ["ENTITY", "ADDRESS", "CITY"]
    per_field = C.null_quarantine(df).collect()
    assert sorted(r["FIELD"] for r in per_field) == ["ADDRESS", "CITY", "ENTITY"]
    assert C.complete_rows(df).count() == 1


@pytest.mark.parametrize("rules", [X.R.ADDRESS_RULES_BASELINE, X.R.ADDRESS_RULES_CORRECTED])
def test_one_lookup_equals_all_rules_without_their_marks(spark, rules):
    marks, words = X.rule_marks(rules)
    assert {"BLVD", "HWY"} <= set(marks) and words["NE"] == "NORTH EAST"
    texts = spark.createDataFrame([(f"12 {a} {b}  5{a}",) for a in [*words, *marks, "MAIN"] for b in ("STE 5", "N", "ROAD")], "v string")
    both = texts.select(X.standardize_address(F.col("v"), rules), X.apply_regex_rules(F.col("v"), rules)).collect()
    assert [r[0] for r in both] == [r[1] for r in both]


def test_corrected_text_is_worked_out_once(spark):
    rows = spark.createDataFrame([(" Caf\u00e9-Bar ",)], "v string").select(X.corrected_text(F.col("v")).alias("v"))
    assert rows.first()["v"] == "CAFE BAR"
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("translate(") == 1


def test_generated_code_is_short_enough_to_be_compiled(spark, tmp_path, capsys):
    spark.createDataFrame([(1, 1, "Oak Cafe Inc", "1 Main St", "Town", "01234")], "FILE_NAME int, ROW_NO long, ENTITY string, "
                          "ADDRESS string, CITY string, ZIPCODE string").write.parquet(str(tmp_path / "rows"))
    C.clean_corrected(spark.read.parquet(str(tmp_path / "rows"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM never compiles a longer method
