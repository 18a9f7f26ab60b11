"""Physical plan properties: pruned scans, no Python in cleaning, no Cartesian products in linkage."""

from recordforge.operators import cleaning as C
from recordforge.plans import baseline as BL
from recordforge.plans import corrected as CR
from recordforge.operators import linkage as L
from recordforge.sources import feeds as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stays_in_the_jvm(spark, sf0001):
    plan = _plan(C.cleaned_rows(S.ingest_sources(spark, sf0001)))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_single_feed_query_reads_one_feed(spark, sf0001):
    plan = _plan(BL.null_sentinels_job(spark, sf0001))
    assert "feed_one" in plan and "feed_two" not in plan


def test_zip_column_query_prunes_the_scan(spark, sf0001):
    plan = _plan(BL.zip5_job(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("name1" not in s and "address1" not in s for s in scans if "feed_one" in s)


def test_linkage_has_no_cartesian_product(spark, sf0001):
    records = CR.corrected_records(CR.corrected_cleaned(spark, sf0001))
    for df in (L.name_links(records), L.address_links(records)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top2_is_limited_before_the_shuffle(spark, sf0001):
    from recordforge.operators import blocking as B
    from recordforge.operators import matching as M
    df = M.block_top2(B.address_residual(BL.complete(spark, sf0001)))
    df.count()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()
