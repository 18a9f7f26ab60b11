"""Loads of change batches in steps, against plain Python over all of them. Listings and changes are made up for the tests."""

from datetime import datetime

import pytest
from recordforge.sources import feeds as S
from recordforge.sources.batch_log import BatchLog

UPDATES = ("update_id long, batch_no int, source_id int, row_no long, name string, address string, city string, zip string, "
           "sent_at timestamp, received_at timestamp")
FEED = [(1, "Oak Cafe", " 1 Oak St", "Town", "01234"), (2, None, "2 Elm St", "Town", "1234.0"), (3, "Oak Cafe", "1 Oak St", "Town", "01234")]


def change(update, batch, row, name, sent=None, source=1):
    return (update, batch, source, row, name, "1 Oak St", "Town", "01234", sent and datetime(2024, 1, sent), datetime(2024, 2, batch))


CHANGES = [change(1, 1, 1, "Fir Inn", 5), change(2, 1, 9, "Elm Bar"), change(2, 1, 9, "Elm Bar"), change(3, 2, 1, "Late Name", 2),
           change(4, 2, 9, "Ash Bar", 7), change(5, 3, 9, "Oak Cafe", 7), change(6, 3, 2, None, 8, source=2), change(7, 5, 8, "Elm Bar", 9),
           change(8, 5, 7, "Birch Bar", 9), change(9, 5, 7, "Ash Bar", 9)]


def tables(spark, path, changes):
    for spec in S.DEFAULT_SOURCES:
        spark.createDataFrame(FEED, spec.schema).write.parquet(S.table_path(path, spec.table))
    spark.createDataFrame(changes, UPDATES).write.parquet(S.table_path(path, "listing_updates"))
    return path


def expected_versions():
    """By record: its feed row, if any, and its changes in order."""
    versions = {(source, row[0]): [(None, *row[1:])] for source in (1, 2) for row in FEED}
    for u in sorted(set(CHANGES), key=lambda u: (u[8] or datetime.min, u[9], u[0])):
        versions.setdefault((u[2], u[3]), []).append((u[0], *u[4:8]))
    return versions


@pytest.fixture
def days(spark, tmp_path):
    """The tables after two batches, after all of them, and with the first batches delivered again."""
    return [tables(spark, str(tmp_path / name), changes)
            for name, changes in (("some", [c for c in CHANGES if c[1] < 3]), ("all", CHANGES), ("again", CHANGES + CHANGES[:5]))]


def test_a_stopped_append_leaves_whole_batches_and_goes_on_behind_them(spark, tmp_path):
    rows = spark.range(300).selectExpr("id", "CAST(1 + id % 3 AS int) AS BATCH_NO")
    log = BatchLog(spark, str(tmp_path / "log"), rows.schema)
    assert log.last() is None and log.read().count() == 0
    (tmp_path / "log" / "BATCH_NO=3").write_text("in the way")
    with pytest.raises(FileExistsError):
        log.append(rows)
    (tmp_path / "log" / "BATCH_NO=3").unlink()
    assert log.last() == 2 and log.read().count() == 200
    assert log.append(rows.filter(f"BATCH_NO > {log.last()}")).exceptAll(rows).count() == 0
    assert log.read().count() == 300
