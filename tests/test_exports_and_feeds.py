"""CSV feeds, reruns of the baseline job, and extracts of the master. All listings are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from recordforge.functions import text as X
from recordforge.operators import linkage as L
from recordforge.plans import baseline, corrected, profiling
from recordforge.sources import feeds as S

ODD = [(1, "A, \"B\" Cafe", " 1 Oak St\t", "x\ny", None), (2, "", None, None, None), (3, None, None, None, None), (4, "back\\", "\\\"", ",", ""),
       (5, None, "only address", None, None), (6, "plain", "p", "q", "\""), (7, "a\r\nb", " ", "é", "01234"), (7, "a\r\nb", " ", "é", "01234")]


def write_feeds(spark, folder, rows_by_spec):
    for spec, rows in rows_by_spec.items():
        spark.createDataFrame(rows, spec.schema).write.mode("overwrite").parquet(S.table_path(folder, spec.table))


def test_csv_files_keep_every_byte(spark, tmp_path):
    write_feeds(spark, str(tmp_path), {spec: ODD for spec in (S.FEED_ONE, S.FEED_TWO, S.FEED_THREE)})
    rows = S.csv_round_trip(spark, str(tmp_path), str(tmp_path / "csv"))
    assert rows.count() == 3 * len(ODD)
    lines = "\n".join(r[0] for r in spark.read.text(str(tmp_path / "csv/feed_three")).collect())
    assert "only address\n" in lines + "\n" and "only address," not in lines


def test_another_header_is_an_error(spark, tmp_path):
    write_feeds(spark, str(tmp_path), {S.FEED_ONE: ODD})
    S.write_csv_feed(S.read_feed(spark, str(tmp_path), S.FEED_ONE).select("address1", "name1", "city1", "zip1"), str(tmp_path / "csv"), "overwrite")
    with pytest.raises(Exception, match="(?i)header"):
        S.csv_scan(spark, str(tmp_path / "csv"), S.FEED_ONE.text_schema).collect()


def test_reruns_of_the_baseline_job(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    both = lambda rows: {S.FEED_ONE: rows, S.FEED_TWO: rows[:1]}
    first = [(1, "Oak Cafe", "1 Oak St", "Town", "01234"), (2, "Elm Bar", "2 Elm St", "Town", "01234"), (3, "Elm Bar", "2 Elm St", "Town", "01234")]
    write_feeds(spark, tables, both(first))
    names = lambda: sorted(r["ENTITY"] for r in baseline.run_baseline(spark, tables, out).collect())
    before = names()
    assert names() == before and "ELM BAR" in before
    write_feeds(spark, tables, both([(1, "Ash Inn", "9 Ash St", "Town", "01234")]))  # leaves the batch of repeats empty
    assert set(names()) == {"ASH INN"}


def test_corrected_text_and_ids_beyond_small_numbers(spark):
    rows = spark.createDataFrame([("Phở Bắc",), ("straße",), ("Ångström Café",)], "v string")
    assert [r[0] for r in rows.select(X.corrected_text(F.col("v"))).collect()] == ["PHO BAC", "STRAE", "ANGSTROM CAFE"]
    one = spark.createDataFrame([("120 9HWY",), ("HWY9A",)], "v string").select(X.corrected_address(F.col("v")))
    assert [r[0] for r in one.collect()] == ["120 HIGHWAY 9", "HIGHWAY 9A"]
    big = spark.createDataFrame([(1, 2**40 + 5, "OAK CAFE", "1 OAK", "T", "1"), (2, 5, "OAK CAFE", "1 OAK", "T", "1"), (2, 2**62, "ELM", "2 ELM", "T", "1")],
                                "FILE_NAME int, ROW_NO long, ENTITY string, ADDRESS string, CITY string, ZIPCODE string")
    got = {(r["FILE_NAME"], r["ROW_NO"]): (r["GROUP_FILE_NAME"], r["GROUP_ROW_NO"], r["GROUP_SIZE"]) for r in corrected.match_components(big).collect()}
    assert got == {(1, 2**40 + 5): (1, 2**40 + 5, 2), (2, 5): (1, 2**40 + 5, 2), (2, 2**62): (2, 2**62, 1)}


def test_pairs_at_a_crowded_address_equal_all_comparisons(spark):
    from recordforge.functions.similarity import gestalt_score
    names = sorted({f"{a}{b} {c}" for a in ("OAK", "ELM", "ASH", "BIRCH") for b in range(12) for c in ("CAFE", "BAR", "INN", "CAFFE")})
    values = spark.createDataFrame([("1 MALL", n) for n in names], "ADDRESS string, ENTITY string")
    got = {(r["A"], r["B"], r["SCORE"]) for r in L.similar_value_pairs(values, ["ADDRESS"], "ENTITY", 80).collect()}
    assert got == {(a, b, gestalt_score(a, b)) for a in names for b in names if a < b and gestalt_score(a, b) >= 80}


def test_bad_zip_sees_a_line_break(spark):
    raw = spark.createDataFrame([(1, "a", "b", "c", "12345\n"), (1, "a", "b", "c", "12345")], "FILE_NAME int, ENTITY string, ADDRESS string, CITY string, ZIPCODE string")
    assert profiling.quality_profile(raw).filter("FIELD = 'ZIPCODE'").first()["BAD_ZIP"] == 1


def test_repeats_add_no_links(spark):
    rows = [(1, i, "OAK CAFE", "1 OAK", "T", "1") for i in range(50)] + [(2, 1, "OAK CAFFE", "1 OAK", "T", "1"), (2, 2, "ELM", "1 OAK", "T", "1")]
    records = spark.createDataFrame(rows, "FILE_NAME int, ROW_NO long, ENTITY string, ADDRESS string, CITY string, ZIPCODE string")
    got = {(r["ENTITY_1"], r["ENTITY_2"], r["RECORDS_1"], r["RECORDS_2"]) for r in corrected.listing_links(records).collect()}
    assert got == {("OAK CAFE", "OAK CAFFE", 50, 1), ("OAK CAFE", "OAK CAFE", 50, 50)}
