"""The corrected mastering job: every input record is accounted for.

Clean with the corrected profile, set incomplete records aside with the
fields they lack, link complete records by name at one address and by
address for one name, group the links transitively, keep one survivor per
group and number the groups. Records with identical cleaned values always
link, so they are collapsed to one graph vertex before grouping; the graph
then grows with the number of distinct records, not with repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.functions.text import FIELDS
from recordforge.operators import cleaning as C
from recordforge.operators import linkage as L
from recordforge.operators.components import labels_by_place
from recordforge.operators.numbering import number_rows
from recordforge.session import lineage_cut, run_dir
from recordforge.sources import feeds as S

VALUE = ["ENTITY", "ADDRESS", "CITY", "ZIPCODE"]
PLACE = ["CITY", "ZIPCODE"]


def corrected_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected cleaning of both feeds, materialized once for the stages that filter and join on it."""
    raw = S.ingest_sources(spark, tables_dir, sentinels=False)
    return lineage_cut(C.clean_corrected(S.spread(raw)), "corrected")


def corrected_records(cleaned: DataFrame) -> DataFrame:
    """Complete records with ENTITY = CLEAN_ENTITY and ADDRESS = CLEAN_ADDRESS."""
    return C.complete_rows(cleaned)


def value_edges(values: DataFrame, threshold: int = 70) -> DataFrame:
    """Links that connect distinct values, with their city and ZIP: name matches at one address, address matches for one name.

    A crowd of values that are all alike gets few links, as groups need no more.
    """
    housed = L.with_house_number(values).filter(F.col("HOUSE").isNotNull())
    return L.connecting_links(values, L.SITE, "ENTITY", "vid", threshold, PLACE).unionByName(
        L.connecting_links(housed, L.NAME_SITE, "ADDRESS", "vid", threshold, PLACE))


def distinct_listings(records: DataFrame, *keys: str) -> DataFrame:
    """The different listings of records with ``_id``: ``vid`` is the smallest id that holds one, N counts its records."""
    return records.groupBy(*VALUE, *keys).agg(
        F.min("_id").alias("vid"), F.count(F.lit(1)).alias("N"), F.collect_set("FILE_NAME").alias("FILES"))


def listing_groups(records: DataFrame, threshold: int = 70, max_iter: int = 60) -> DataFrame:
    """The different listings of records with ``_id``, each with its ``group`` (smallest record id of its component)."""
    values = lineage_cut(distinct_listings(records), "values")
    labels = labels_by_place(value_edges(values, threshold), PLACE, max_iter).select(F.col("id").alias("vid"), "label")
    return lineage_cut(values.join(labels, "vid", "left").withColumn("group", F.coalesce("label", "vid")).drop("label"), "listing_groups")


def _identified(records: DataFrame) -> DataFrame:
    return records.withColumn("_id", L.record_id("FILE_NAME", "ROW_NO"))


def record_groups(records: DataFrame, threshold: int = 70, max_iter: int = 60) -> DataFrame:
    """Each complete record with ``_id`` and ``group`` (smallest record id of its component).

    Records with identical values are one vertex ``vid``, the smallest record id among them.
    """
    with_id = _identified(records)
    groups = listing_groups(with_id, threshold, max_iter).select(*VALUE, "vid", "group")
    return lineage_cut(with_id.join(groups, VALUE), "groups")


def match_components(records: DataFrame, threshold: int = 70, max_iter: int = 60) -> DataFrame:
    groups = record_groups(records, threshold, max_iter)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("GROUP_SIZE"))
    return groups.join(sizes, "group").select(
        "FILE_NAME", "ROW_NO", L.id_file(F.col("group")).alias("GROUP_FILE_NAME"),
        L.id_row(F.col("group")).alias("GROUP_ROW_NO"), "GROUP_SIZE")


def _survivor_key():
    """Longest name first, then alphabetically first name, address, city, ZIP, then lowest record id."""
    return F.struct((-F.length("ENTITY")).alias("k0"), "ENTITY", "ADDRESS", "CITY", "ZIPCODE", "_id")


def survivors(groups: DataFrame, key: str) -> DataFrame:
    """One master row for each ``key`` among grouped records, without an ID; ``_survivor`` is the record it shows."""
    return listing_survivors(distinct_listings(groups, key), key)


def listing_survivors(listings: DataFrame, key: str) -> DataFrame:
    """The rows of :func:`survivors`, from the different listings of each ``key``."""
    per_group = listings.withColumnRenamed("vid", "_id").groupBy(key).agg(
        F.min_by(F.struct(*VALUE, "_id"), _survivor_key()).alias("s"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("FILES")))).alias("SOURCES"),
        F.sum("N").alias("COUNT_OCCURRENCES"))
    return per_group.select(key, *[F.col(f"s.{c}").alias(c) for c in VALUE],
                            F.col("s._id").alias("_survivor"), "SOURCES", "COUNT_OCCURRENCES")


def businesses(records: DataFrame, threshold: int = 70, max_iter: int = 60) -> DataFrame:
    """The businesses of complete records, by ``group`` and without IDs.

    Linked records always share city and ZIP, so those of some places can be grouped without all others.
    """
    return listing_survivors(listing_groups(_identified(records), threshold, max_iter), "group").drop("_survivor")


def number_businesses(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Master rows of grouped listings, and each listing with the ID of its business and the record that this one shows."""
    unnumbered = lineage_cut(listing_survivors(listings, "group"), "survivors")  # numbering reads them twice
    numbered = number_rows(unnumbered, VALUE + ["group"], "ID")
    known = listings.select(*VALUE, "group").join(numbered.select("group", "ID", "_survivor"), "group").drop("group")
    return numbered.select("ID", *VALUE, "SOURCES", "COUNT_OCCURRENCES"), known


def lineage_of(records: DataFrame, known: DataFrame) -> DataFrame:
    """The lineage from master ID to records with ``_id``, through the listing that each record holds."""
    return records.join(known, VALUE).select("ID", "FILE_NAME", "ROW_NO", (F.col("_id") == F.col("_survivor")).alias("IS_SURVIVOR"))


def master_and_lineage(groups: DataFrame):
    """Master rows per group and the lineage from master ID to member records."""
    master, known = number_businesses(distinct_listings(groups, "group"))
    return master, lineage_of(groups, known)


def fingerprint(file_name, row_no):
    """Integer value of the first 15 hex digits of md5('FILE_NAME:ROW_NO'), as DECIMAL(38,0)."""
    text = F.concat_ws(":", F.col(file_name).cast("string"), F.col(row_no).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(38,0)")


def stage_checksum(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("ROWS"),
                  F.coalesce(F.sum(fingerprint("FILE_NAME", "ROW_NO")), F.lit(0)).cast("decimal(38,0)")
                  .alias("CHECKSUM")).select(F.lit(stage).alias("STAGE"), "ROWS", "CHECKSUM")


def mastered_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The different listings behind the master that ``build_master`` wrote under ``out_dir``, each with the ID of its business."""
    return spark.read.parquet(f"{out_dir}/listings").select(*VALUE, "ID")


class LoadDoesNotReconcile(RuntimeError):
    """Raised when input records are not exactly the quarantined plus the mastered ones."""


def reconcile(raw: DataFrame, quarantine: DataFrame, lineage: DataFrame) -> DataFrame:
    """Counts and checksums per stage; raises when input != quarantine + mastered."""
    report = (stage_checksum(raw, "input").unionByName(stage_checksum(quarantine, "quarantine"))
              .unionByName(stage_checksum(lineage, "mastered")))
    rows = {r["STAGE"]: (r["ROWS"], r["CHECKSUM"]) for r in report.collect()}
    inp, q, m = rows["input"], rows["quarantine"], rows["mastered"]
    if inp[0] != q[0] + m[0] or inp[1] != q[1] + m[1]:
        raise LoadDoesNotReconcile(f"input {inp} != quarantine {q} + mastered {m}")
    return report


def run_corrected(spark: SparkSession, tables_dir: str, out_dir: str, threshold: int = 70, max_iter: int = 60):
    """Run the corrected job, writing ``quarantine/``, ``master/``, ``listings/`` and ``lineage/`` under ``out_dir``."""
    return build_master(corrected_cleaned(spark, tables_dir), out_dir, threshold, max_iter)


def build_master(cleaned: DataFrame, out_dir: str, threshold: int = 70, max_iter: int = 60):
    """Master, lineage and quarantine of cleaned records, written under ``out_dir``.

    Listings are grouped and numbered without their records, which join once, for the lineage.
    """
    spark = cleaned.sparkSession
    quarantine = C.quarantine_incomplete(cleaned)
    S.write_table(quarantine, f"{out_dir}/quarantine")
    records = _identified(corrected_records(cleaned))
    master, known = number_businesses(listing_groups(records, threshold, max_iter))
    S.write_table(master, f"{out_dir}/master")
    S.write_table(known, f"{out_dir}/listings")
    S.write_table(lineage_of(records, spark.read.parquet(f"{out_dir}/listings")), f"{out_dir}/lineage")
    return (spark.read.parquet(f"{out_dir}/master"), spark.read.parquet(f"{out_dir}/lineage"),
            spark.read.parquet(f"{out_dir}/quarantine"))


def impute_from_master(quarantine: DataFrame, records: DataFrame) -> DataFrame:
    """Fill the one missing field when the other three identify exactly one value among complete records.

    Each complete record offers every field under the other three, and only what an incomplete record asks for goes on.
    """
    single = quarantine.filter(F.size("MISSING") == 1).select(
        "FILE_NAME", "ROW_NO", F.col("MISSING")[0].alias("FIELD"), F.array_compact(F.array(*FIELDS)).alias("OTHERS"))
    offers = F.array(*[F.struct(F.lit(f).alias("FIELD"), F.array(*[o for o in FIELDS if o != f]).alias("OTHERS"), F.col(f).alias("VALUE")) for f in FIELDS])
    offered = records.select(F.inline(offers)).join(single.select("FIELD", "OTHERS").distinct(), ["FIELD", "OTHERS"], "left_semi")
    known = offered.groupBy("FIELD", "OTHERS").agg(F.min("VALUE").alias("VALUE"), F.max("VALUE").alias("_last")).filter("VALUE = _last")
    return single.join(known, ["FIELD", "OTHERS"]).select("FILE_NAME", "ROW_NO", "FIELD", "VALUE")


def listing_links(records: DataFrame, threshold: int = 70) -> DataFrame:
    """Linked listings with the number of records behind each; a listing of several records is also linked with itself.

    Grouping needs no more than this, and however often a record repeats, it adds no link.
    """
    counted = records.groupBy(*VALUE).agg(F.count("*").alias("N"))
    links = L.listing_links(counted.select(*VALUE), threshold).groupBy("ONE", "OTHER").agg(F.max("SCORE").alias("SCORE"))
    of = lambda side, n: counted.select(F.struct(*VALUE).alias(side), F.col("N").alias(f"RECORDS_{n}"))
    linked = links.join(of("ONE", 1), "ONE").join(of("OTHER", 2), "OTHER")
    repeated = counted.filter("N > 1").select(F.struct(*VALUE).alias("ONE"), F.struct(*VALUE).alias("OTHER"), F.lit(100).alias("SCORE"),
                                              F.col("N").alias("RECORDS_1"), F.col("N").alias("RECORDS_2"))
    return linked.unionByName(repeated).select(
        F.col("ONE.ENTITY").alias("ENTITY_1"), F.col("ONE.ADDRESS").alias("ADDRESS_1"), F.col("OTHER.ENTITY").alias("ENTITY_2"),
        F.col("OTHER.ADDRESS").alias("ADDRESS_2"), "ONE.CITY", "ONE.ZIPCODE", "SCORE", "RECORDS_1", "RECORDS_2")


# ------------------------------------------------------ (spark, dir) jobs

def clean_corrected_job(spark, tables_dir):
    return C.clean_corrected(S.ingest_sources(spark, tables_dir, sentinels=False))


def quarantine_incomplete_job(spark, tables_dir):
    """Write the quarantine table and return it as read back."""
    path = f"{run_dir(spark, 'quarantine')}/quarantine"
    S.write_table(C.quarantine_incomplete(corrected_cleaned(spark, tables_dir)), path)
    return spark.read.parquet(path)


def _records(spark, tables_dir):
    return corrected_records(corrected_cleaned(spark, tables_dir))


def link_sources_job(spark, tables_dir):
    return L.name_links(_records(spark, tables_dir))


def fuzzy_address_match_job(spark, tables_dir):
    return L.address_links(_records(spark, tables_dir))


def route_by_score_job(spark, tables_dir):
    return L.route_pairs(_records(spark, tables_dir))


def match_components_job(spark, tables_dir):
    return match_components(_records(spark, tables_dir))


def master_build_corrected_job(spark, tables_dir):
    master, _, _ = run_corrected(spark, tables_dir, run_dir(spark, "master_corrected"))
    return master


def master_lineage_job(spark, tables_dir):
    _, lineage, _ = run_corrected(spark, tables_dir, run_dir(spark, "master_corrected"))
    return lineage


def load_checksums_job(spark, tables_dir):
    out = run_dir(spark, "master_corrected")
    _, lineage, quarantine = run_corrected(spark, tables_dir, out)
    raw = S.ingest_sources(spark, tables_dir, sentinels=False)
    return reconcile(raw, quarantine, lineage)


def impute_from_master_job(spark, tables_dir):
    cleaned = corrected_cleaned(spark, tables_dir)
    return impute_from_master(C.quarantine_incomplete(cleaned), corrected_records(cleaned))


def oversized_blocks(records: DataFrame, cap: int = 50) -> DataFrame:
    """Address blocks (sources ignored) with more than ``cap`` records."""
    blocks = records.groupBy(*L.SITE).agg(F.count(F.lit(1)).alias("ROWS"),
                                          F.count_distinct("FILE_NAME").cast("int").alias("N_SOURCES"))
    return blocks.filter(F.col("ROWS") > cap).withColumn(
        "PAIRS", F.expr("ROWS * (ROWS - 1) div 2"))


def sorted_neighbour_pairs(records: DataFrame, cap: int = 50, window: int = 5, threshold: int = 70) -> DataFrame:
    """Name matches in oversized blocks among records at most ``window - 1`` apart in name order."""
    big = oversized_blocks(records, cap).select(*L.SITE)
    members = records.join(big, L.SITE, "left_semi")
    ranked = number_rows(members, ["ENTITY", "FILE_NAME", "ROW_NO"], "_pos", group_cols=L.SITE)
    left = ranked.select(*L.SITE, F.col("_pos"), F.col("FILE_NAME").alias("F1"), F.col("ROW_NO").alias("R1"),
                         F.col("ENTITY").alias("E1"))
    right = ranked.select(*L.SITE, "_pos", F.explode(F.sequence(F.lit(1), F.lit(window - 1))).alias("_k"),
                          F.col("FILE_NAME").alias("F2"), F.col("ROW_NO").alias("R2"), F.col("ENTITY").alias("E2"))
    right = right.withColumn("_pos", F.col("_pos") - F.col("_k")).drop("_k")
    pairs = left.join(right, L.SITE + ["_pos"])
    scored = pairs.withColumn("NAME_SCORE", L.score(F.least("E1", "E2"), F.greatest("E1", "E2")))
    first_low = F.struct("F1", "R1") < F.struct("F2", "R2")
    pick = lambda a, b: F.when(first_low, F.col(a)).otherwise(F.col(b))
    return scored.filter(F.col("NAME_SCORE") >= threshold).select(
        pick("F1", "F2").alias("FILE_NAME_1"), pick("R1", "R2").alias("ROW_NO_1"),
        pick("F2", "F1").alias("FILE_NAME_2"), pick("R2", "R1").alias("ROW_NO_2"), "NAME_SCORE")


def oversized_blocks_job(spark, tables_dir):
    return oversized_blocks(_records(spark, tables_dir))


def sorted_neighbour_pairs_job(spark, tables_dir):
    return sorted_neighbour_pairs(_records(spark, tables_dir))


def listing_links_job(spark, tables_dir):
    return listing_links(_records(spark, tables_dir))
