"""Screening of change messages before they are applied.

A change may describe another business than the record it replaces: a mixed-up row number, or a shop
that has moved in. Each complete change is compared with the version of its record that is stored by
then. If neither name nor address is similar, it is held for review and the stored version stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.functions.similarity import gestalt_score
from recordforge.operators import cleaning as C
from recordforge.plans import corrected as CR
from recordforge.plans import incremental as INC
from recordforge.session import Workspace, run_dir
from recordforge.sources import feeds as S

ORDER = ["SENT_AT", "RECEIVED_AT", "UPDATE_ID"]


def screened_changes(stored: DataFrame, changes: DataFrame, threshold: int = 70) -> DataFrame:
    """ROUTE, NAME_SCORE and ADDRESS_SCORE of each cleaned change: 'push', 'review' or 'quarantine' if incomplete.

    ``stored`` holds the cleaned records before the changes. What a change is compared with depends on the
    verdicts before it, so the changes of a record are read in order by one task, which keeps only the
    last stored version in memory.
    """
    complete = changes.dropna(subset=CR.VALUE).select("FILE_NAME", "ROW_NO", *ORDER, "ENTITY", "ADDRESS")
    known = (stored.dropna(subset=CR.VALUE).join(complete.select("FILE_NAME", "ROW_NO").distinct(), ["FILE_NAME", "ROW_NO"], "left_semi")
             .select("FILE_NAME", "ROW_NO", "ENTITY", "ADDRESS"))
    history = (complete.unionByName(known, allowMissingColumns=True).withColumn("IS_CHANGE", F.col("UPDATE_ID").isNotNull())
               .repartition("FILE_NAME", "ROW_NO").sortWithinPartitions("FILE_NAME", "ROW_NO", "IS_CHANGE", *ORDER))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record, version = None, None
        for batch in batches:
            out = []
            for file, row, update, name, address in zip(*[batch[c] for c in ("FILE_NAME", "ROW_NO", "UPDATE_ID", "ENTITY", "ADDRESS")]):
                if record != (file, row):
                    record, version = (file, row), None
                scores = [gestalt_score(min(a, b), max(a, b)) for a, b in zip(version, (name, address))] if version else [None, None]
                pushed = version is None or max(scores) >= threshold
                if pushed:
                    version = name, address
                if update:
                    out.append((int(update), *scores, "push" if pushed else "review"))
            yield pd.DataFrame(out, columns=["UPDATE_ID", "NAME_SCORE", "ADDRESS_SCORE", "ROUTE"]).astype({"NAME_SCORE": "Int32", "ADDRESS_SCORE": "Int32"})

    columns = history.select("FILE_NAME", "ROW_NO", F.col("UPDATE_ID").cast("string").alias("UPDATE_ID"), "ENTITY", "ADDRESS")
    judged = columns.mapInPandas(judge, "UPDATE_ID long, NAME_SCORE int, ADDRESS_SCORE int, ROUTE string")
    return changes.select("UPDATE_ID", F.col("FILE_NAME").alias("SOURCE_ID"), "ROW_NO").join(judged, "UPDATE_ID", "left").select(
        "UPDATE_ID", "SOURCE_ID", "ROW_NO", "NAME_SCORE", "ADDRESS_SCORE", F.coalesce("ROUTE", F.lit("quarantine")).alias("ROUTE"))


def screen_updates(spark: SparkSession, tables_dir: str, out_dir: str, threshold: int = 70) -> DataFrame:
    """Screen all change messages.

    Also writes ``records`` (the source records with only the pushed changes applied), ``review`` (changes
    that are held) and ``quarantine`` (incomplete ones), the last two with the values as they were sent.
    """
    work = Workspace(spark, "screening", out_dir)
    sent = work.keep(INC.distinct_changes(S.read_table(spark, tables_dir, "listing_updates")), "sent")
    changes = work.keep(INC.changed_records(sent, keep=ORDER), "changes")
    stored = C.match_projection(CR.corrected_cleaned(spark, tables_dir))
    screened = work.keep(screened_changes(stored, changes, threshold), "screened")
    routed = lambda route: sent.join(screened.filter(F.col("ROUTE") == route).select("UPDATE_ID"), "UPDATE_ID", "left_semi")
    S.write_table(INC.current_records(INC.feed_records(spark, tables_dir), routed("push")), f"{out_dir}/records")
    for route in ("review", "quarantine"):
        S.write_table(routed(route), f"{out_dir}/{route}")
    return screened


def screen_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screen_updates(spark, tables_dir, run_dir(spark, "screen_updates"))
