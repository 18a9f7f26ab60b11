import base64
import gzip
import hashlib

import pytest
import pyspark.sql.functions as F

from recordforge.llm import warc

PAGES = [(3, "http://a.example/x y\r\n", "<p>ñ</p>"), (7, None, "<p>ñ</p>"), (5, "http://b.example", "<p>ñ</p>"), (1, "u", None),
         (9, "u", ""), (4, "u", "WARC/1.1\r\n\r\n" * 400), (8, "u", "x" * 1000), (None, "u", "no key"), (None, "u", "<p>ñ</p>")]


def archived(spark, folder, pages, least=0):
    plan = warc.planned(pages, least)
    made = warc.write_archives(warc.payload_chunks(pages, plan, chunk_bytes=64), f"file://{folder}/archives")
    made.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


@pytest.mark.parametrize("least", [0, 500])
def test_round_trip_in_chunks(spark, tmp_path, least):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    archives = archived(spark, tmp_path, pages, least)
    rows = warc.read_archives(archives).orderBy("record_id", "chunk_no").collect()
    last = [r for r in rows if r["is_last"]]
    assert len(last) == len(PAGES)
    for row in last:
        key = None if row["record_id"] is None else int(row["record_id"])
        texts = {(html or "").encode() for page, _, html in PAGES if page == key}
        payload = next(t for t in texts if base64.b32encode(hashlib.sha1(t).digest()).decode() == row["payload_digest"])
        equal = [page for page, _, html in PAGES if (html or "").encode() == payload and page is not None]
        first = min(equal, default=key) if len(payload) >= least else key
        assert row["payload_bytes"] == len(payload)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if key == first else ("revisit", str(first)))
        if key == first and key is not None:
            assert b"".join(bytes(r["data"]) for r in rows if r["record_id"] == str(key)) == payload
    for path in archives.collect():
        with gzip.open(path["path"].removeprefix("file://")) as file:
            assert file.readline() == b"WARC/1.1\r\n"


def test_pages_without_an_id_are_read_back(spark, tmp_path):
    spark.createDataFrame([(None, "u", "x"), (2, "u", "x"), (None, None, None)], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted(map(str, warc.page_archives(spark, str(tmp_path)).select("page_id", "record_type", "refers_to", "payload_bytes").collect()))
    assert got == ["Row(page_id=2, record_type='response', refers_to=None, payload_bytes=1)", "Row(page_id=None, record_type='response', refers_to=None, payload_bytes=0)",
                   "Row(page_id=None, record_type='revisit', refers_to=2, payload_bytes=1)"]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(archived(spark, tmp_path, pages)).count() == 0
