"""A seventeen-row mastering case traced by hand, for both profiles (rows made up for the test)."""

from pyspark.sql import functions as F

from recordforge.plans import baseline as BL
from recordforge.plans import corrected as CR

CASE = [
    (1, "BLUE CAFE", 1), (1, "BLUE CAFE", 2),
    (2, "RED HEN", 1), (2, "RED HEN", 1), (2, "RED HENS", 1),
    (3, "MARIOS DELI SHOP", 1), (3, "MARIOS DELIS", 1),
    (4, "OAK BAR", 1), (4, "OAK BARN", 1), (4, "ZEN SPA", 1),
    (5, "BLUE CAFE", 1), (5, "QUICK WASH", 1),
    (6, "QUICK WASH", 1),
    (7, "ALPHA", 1), (7, "GAMMA", 1), (7, "BETA", 2), (7, "DELTA", 2),
]


def _rows(spark):
    data = [(src, i + 1, name, f"{addr} PINE ROAD", "TOWN", "00501") for i, (addr, name, src) in enumerate(CASE)]
    return spark.createDataFrame(data, "FILE_NAME int, ROW_NO long, ENTITY string, ADDRESS string, CITY string, "
                                       "ZIPCODE string")


def test_baseline_batches_and_master(spark):
    rows = _rows(spark)
    sizes = [b.count() for b in BL.batch_frames(rows)]
    assert sizes == [3, 1, 4, 2]
    master = BL.number_master(BL.occurrence_counts(BL.union_batches(rows)))
    got = {(r["ENTITY"], r["ADDRESS"], r["FILE_NAME"]): r["COUNT_OCCURRENCES"] for r in master.collect()}
    assert got == {
        ("BLUE CAFE", "1 PINE ROAD", 1): 1, ("BLUE CAFE", "1 PINE ROAD", 2): 1,
        ("RED HEN", "2 PINE ROAD", 1): 1, ("MARIOS DELIS", "3 PINE ROAD", 1): 1,
        ("OAK BARN", "4 PINE ROAD", 1): 1, ("BLUE CAFE", "5 PINE ROAD", 1): 2,
        ("QUICK WASH", "5 PINE ROAD", 1): 2, ("QUICK WASH", "6 PINE ROAD", 1): 1,
    }
    ids = sorted(r["ID"] for r in master.collect())
    assert ids == list(range(1, 9))
    ordered = [(r["ENTITY"], r["ADDRESS"], r["FILE_NAME"]) for r in master.orderBy("ID").collect()]
    assert ordered == sorted(ordered)


def test_corrected_master_accounts_for_every_record(spark):
    rows = _rows(spark)
    groups = CR.record_groups(rows)
    master, lineage = CR.master_and_lineage(groups)
    got = {(r["ENTITY"], r["ADDRESS"]): (r["COUNT_OCCURRENCES"], r["SOURCES"]) for r in master.collect()}
    assert got == {
        ("BLUE CAFE", "1 PINE ROAD"): (2, [1, 2]), ("RED HENS", "2 PINE ROAD"): (3, [1]),
        ("MARIOS DELI SHOP", "3 PINE ROAD"): (2, [1]), ("OAK BARN", "4 PINE ROAD"): (2, [1]),
        ("ZEN SPA", "4 PINE ROAD"): (1, [1]), ("BLUE CAFE", "5 PINE ROAD"): (1, [1]),
        ("QUICK WASH", "5 PINE ROAD"): (1, [1]), ("QUICK WASH", "6 PINE ROAD"): (1, [1]),
        ("ALPHA", "7 PINE ROAD"): (1, [1]), ("GAMMA", "7 PINE ROAD"): (1, [1]),
        ("BETA", "7 PINE ROAD"): (1, [2]), ("DELTA", "7 PINE ROAD"): (1, [2]),
    }
    assert lineage.count() == 17
    per_id = lineage.groupBy("ID").agg(F.count_if("IS_SURVIVOR").alias("s")).collect()
    assert all(r["s"] == 1 for r in per_id)


def test_stored_listings_name_the_business_of_every_record(spark, tmp_path):
    cleaned = _rows(spark).withColumns({"CLEAN_ENTITY": F.col("ENTITY"), "CLEAN_ADDRESS": F.col("ADDRESS")})
    _, lineage, _ = CR.build_master(cleaned, str(tmp_path))
    want = {(*r[:4], r["ID"]) for r in cleaned.join(lineage, ["FILE_NAME", "ROW_NO"]).select(*CR.VALUE, "ID").collect()}
    got = [tuple(r) for r in CR.mastered_listings(spark, str(tmp_path)).collect()]
    assert set(got) == want and len(got) == len(want) < len(CASE)


def test_exact_duplicates_agree_between_blocks(spark, sf001):
    from recordforge.operators import blocking as B
    rows = BL.complete(spark, sf001)
    a = B.exact_duplicates(B.address_collisions(rows))
    n = B.exact_duplicates(B.name_collisions(rows))
    d = B.exact_duplicates(rows)
    assert a.exceptAll(n).count() == 0 and n.exceptAll(a).count() == 0 and d.exceptAll(a).count() == 0


def test_singletons_and_collisions_partition_complete_rows(spark, sf001):
    from recordforge.operators import blocking as B
    rows = BL.complete(spark, sf001)
    s, c = B.address_singletons(rows), B.address_collisions(rows)
    assert s.count() + c.count() == rows.count()
    assert s.unionByName(c).exceptAll(rows.select(*s.columns)).count() == 0


def test_corrected_load_reconciles(spark, sf0001):
    from recordforge.session import run_dir
    from recordforge.sources import feeds as S
    out = run_dir(spark, "reconcile-test")
    master, lineage, quarantine = CR.run_corrected(spark, sf0001, out)
    raw = S.ingest_sources(spark, sf0001, sentinels=False)
    report = {r["STAGE"]: r["ROWS"] for r in CR.reconcile(raw, quarantine, lineage).collect()}
    assert report["input"] == report["quarantine"] + report["mastered"]
    assert master.agg(F.sum("COUNT_OCCURRENCES")).collect()[0][0] == report["mastered"]
