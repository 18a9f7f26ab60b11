"""The baseline mastering job, stage by stage.

Stages: ingest and clean both feeds, keep complete rows, then stage four
batches of survivors (address singletons, exact duplicates, fuzzy survivors
of the address pass and of the name pass), count staged records and number
the master 1..N. Each ``*_job(spark, tables_dir)`` function reads the feeds
from ``tables_dir`` and returns one stage as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.functions.text import FIELDS
from recordforge.operators import blocking as B
from recordforge.operators import cleaning as C
from recordforge.operators import matching as M
from recordforge.operators.numbering import number_rows
from recordforge.session import lineage_cut, path_exists, run_dir
from recordforge.sources import feeds as S

STAGED_COLUMNS = ("BATCH", "FILE_NAME", "ROW_NO", "ENTITY", "ADDRESS", "CITY", "ZIPCODE")
MASTER_ORDER = ("ENTITY", "ADDRESS", "CITY", "ZIPCODE", "FILE_NAME")


# ------------------------------------------------------------ composition

def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of both feeds, materialized once.

    The cleaning expressions are long rule chains; materializing them keeps
    filters and join keys from being rewritten into copies of those chains
    and lets every later stage read the cleaned columns directly.
    """
    return lineage_cut(C.cleaned_rows(S.spread(S.ingest_sources(spark, tables_dir))), "cleaned")


def complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.complete_rows(cleaned(spark, tables_dir))


def _tag(df: DataFrame, batch: int) -> DataFrame:
    return df.select(F.lit(batch).cast("int").alias("BATCH"), "FILE_NAME",
                     F.col("ROW_NO").cast("bigint").alias("ROW_NO"), "ENTITY", "ADDRESS", "CITY", "ZIPCODE")


def batch_frames(rows: DataFrame) -> list[DataFrame]:
    """The four staged batches over complete rows, each tagged with its number."""
    dups = B.exact_duplicates(rows).withColumn("ROW_NO", F.lit(None).cast("bigint"))
    return [
        _tag(B.address_singletons(rows), 1),
        _tag(dups, 2),
        _tag(M.fuzzy_dedup(B.address_residual(rows)), 3),
        _tag(M.fuzzy_dedup(B.name_residual(rows)), 4),
    ]


def address_pass(rows: DataFrame) -> DataFrame:
    b1, b2, b3, _ = batch_frames(rows)
    return b1.unionByName(b2).unionByName(b3)


def name_pass(rows: DataFrame) -> DataFrame:
    return M.fuzzy_dedup(B.name_residual(rows))


def union_batches(rows: DataFrame) -> DataFrame:
    b1, b2, b3, b4 = batch_frames(rows)
    return b1.unionByName(b2).unionByName(b3).unionByName(b4)


def staged_values(staged: DataFrame) -> DataFrame:
    """Trim each text value and turn an empty result into null, as text staging does."""
    return staged.withColumns({f: F.nullif(F.trim(F.col(f)), F.lit("")) for f in FIELDS})


def occurrence_counts(staged: DataFrame) -> DataFrame:
    """Distinct staged records with the number of staged rows behind each."""
    return (staged_values(staged).groupBy(*MASTER_ORDER)
            .agg(F.count(F.lit(1)).alias("COUNT_OCCURRENCES"))
            .select(*MASTER_ORDER, "COUNT_OCCURRENCES"))


def number_master(counts: DataFrame) -> DataFrame:
    """ID 1..N in ascending (ENTITY, ADDRESS, CITY, ZIPCODE, FILE_NAME), nulls first."""
    numbered = number_rows(counts, list(MASTER_ORDER), "ID")
    return numbered.select("ID", *MASTER_ORDER, "COUNT_OCCURRENCES")


# ------------------------------------------------------------ the full job

def feed_version(spark: SparkSession, tables_dir: str) -> str:
    """Changes whenever a feed file is replaced, added or taken away."""
    files = [S.read_feed(spark, tables_dir, spec).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             for spec in S.DEFAULT_SOURCES]
    version = S.union_sources(files).distinct().agg(F.sum(F.xxhash64("*").cast("decimal(38,0)")).cast("string")).first()[0]
    return (version or "empty").replace("-", "m")


def run_baseline(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Run the baseline job from feeds in ``tables_dir`` to a CSV master under ``out_dir``.

    Layout: ``runs/<feed version>-<number>/`` holds the cleaned snapshot and one
    staging folder per batch, ``master/`` the result as CSV with a header. A run that
    stopped goes on from its snapshot; a finished run, or one over other feeds, is never
    reused, and each batch replaces its own folder, so nothing is lost, doubled or stale.
    """
    version, number = feed_version(spark, tables_dir), 0
    while path_exists(spark, f"{out_dir}/runs/{version}-{number}/finished"):
        number += 1
    run = f"{out_dir}/runs/{version}-{number}"
    if not path_exists(spark, f"{run}/cleaned/_SUCCESS"):
        S.write_table(C.cleaned_rows(S.spread(S.ingest_sources(spark, tables_dir))), f"{run}/cleaned", "parquet", "overwrite")
    rows = C.complete_rows(spark.read.parquet(f"{run}/cleaned"))
    for batch, frame in enumerate(batch_frames(rows), 1):
        S.write_table(frame.drop("BATCH"), f"{run}/staging/BATCH={batch}", "parquet", "overwrite")
    staged = spark.read.parquet(f"{run}/staging")

    master = number_master(occurrence_counts(staged))
    S.write_table(master, f"{out_dir}/master", "csv", "overwrite")
    spark.range(1).write.mode("overwrite").parquet(f"{run}/finished")
    return spark.read.schema(S.MASTER_CSV_SCHEMA).option("header", True).option("escape", '"').csv(
        f"{out_dir}/master")


# ------------------------------------------------------ (spark, dir) jobs

def ingest_sources_job(spark, tables_dir):
    return S.ingest_sources(spark, tables_dir)


def conform_source_job(spark, tables_dir):
    return S.conform_source(S.read_feed(spark, tables_dir, S.FEED_TWO), S.FEED_TWO)


def null_sentinels_job(spark, tables_dir):
    conformed = S.conform_source(S.read_feed(spark, tables_dir, S.FEED_ONE), S.FEED_ONE)
    return conformed.select("ROW_NO", F.col("ENTITY").alias("NAME"), "ADDRESS", "CITY",
                            F.col("ZIPCODE").alias("ZIP"))


def normalize_text_job(spark, tables_dir):
    return C.normalize_text(S.ingest_sources(spark, tables_dir))


def strip_special_job(spark, tables_dir):
    return C.strip_special(C.normalize_text(S.ingest_sources(spark, tables_dir)))


def zip5_job(spark, tables_dir):
    stripped = C.strip_special(C.normalize_text(S.ingest_sources(spark, tables_dir)))
    return C.zip5(stripped).select("FILE_NAME", "ROW_NO", "ZIPCODE")


def basic_clean_job(spark, tables_dir):
    return C.basic_clean(S.ingest_sources(spark, tables_dir))


def standardize_address_job(spark, tables_dir):
    return C.standardize_address(C.basic_clean(S.ingest_sources(spark, tables_dir))).select(
        "FILE_NAME", "ROW_NO", "ADDRESS", "CLEAN_ADDRESS")


def strip_legal_suffix_job(spark, tables_dir):
    return C.strip_legal_suffix(C.basic_clean(S.ingest_sources(spark, tables_dir))).select(
        "FILE_NAME", "ROW_NO", "ENTITY", "STRIPPED_ENTITY")


def brand_prefix_job(spark, tables_dir):
    from recordforge.functions import text as X
    stripped = C.strip_legal_suffix(C.basic_clean(S.ingest_sources(spark, tables_dir)))
    return stripped.select("FILE_NAME", "ROW_NO", X.brand_prefix(F.col("STRIPPED_ENTITY")).alias("BRAND_ENTITY"))


def brand_pattern_job(spark, tables_dir):
    from recordforge.functions import text as X
    stripped = C.strip_legal_suffix(C.basic_clean(S.ingest_sources(spark, tables_dir)))
    branded = stripped.withColumn("BRAND_ENTITY", X.brand_prefix(F.col("STRIPPED_ENTITY")))
    return branded.select("FILE_NAME", "ROW_NO", X.brand_pattern(F.col("BRAND_ENTITY")).alias("CLEAN_ENTITY"))


def clean_entity_job(spark, tables_dir):
    return C.clean_entity(C.basic_clean(S.ingest_sources(spark, tables_dir))).select(
        "FILE_NAME", "ROW_NO", "ENTITY", "CLEAN_ENTITY")


def cleaned_snapshot_job(spark, tables_dir):
    """Write the cleaned snapshot (overwrite) and return it as read back."""
    path = f"{run_dir(spark, 'cleaned_snapshot')}/cleaned"
    S.write_table(C.cleaned_rows(S.spread(S.ingest_sources(spark, tables_dir))), path, "parquet", "overwrite")
    return spark.read.parquet(path)


def complete_rows_job(spark, tables_dir):
    return complete(spark, tables_dir)


def null_quarantine_job(spark, tables_dir):
    return C.null_quarantine(cleaned(spark, tables_dir))


def block_counts_job(spark, tables_dir):
    return B.block_counts(complete(spark, tables_dir))


def address_singletons_job(spark, tables_dir):
    return B.address_singletons(complete(spark, tables_dir))


def address_collisions_job(spark, tables_dir):
    return B.address_collisions(complete(spark, tables_dir))


def address_exact_duplicates_job(spark, tables_dir):
    return B.exact_duplicates(complete(spark, tables_dir))


def address_residual_job(spark, tables_dir):
    return B.address_residual(complete(spark, tables_dir))


def name_collisions_job(spark, tables_dir):
    return B.name_collisions(complete(spark, tables_dir))


def name_exact_duplicates_job(spark, tables_dir):
    return B.exact_duplicates(B.name_collisions(complete(spark, tables_dir)))


def name_residual_job(spark, tables_dir):
    return B.name_residual(complete(spark, tables_dir))


def block_rank_job(spark, tables_dir):
    return M.block_rank(B.address_residual(complete(spark, tables_dir)))


def block_top2_job(spark, tables_dir):
    return M.block_top2(B.address_residual(complete(spark, tables_dir)))


def candidate_pairs_job(spark, tables_dir):
    return M.candidate_pairs(M.block_top2(B.address_residual(complete(spark, tables_dir))))


def _scored(spark, tables_dir):
    return M.score_pairs(M.candidate_pairs(M.block_top2(B.address_residual(complete(spark, tables_dir)))))


def score_pairs_job(spark, tables_dir):
    return _scored(spark, tables_dir)


def unpivot_pairs_job(spark, tables_dir):
    return M.unpivot_pairs(_scored(spark, tables_dir))


def pair_survivors_job(spark, tables_dir):
    return M.pair_survivors(M.unpivot_pairs(_scored(spark, tables_dir)))


def fuzzy_dedup_job(spark, tables_dir):
    return M.fuzzy_dedup(B.address_residual(complete(spark, tables_dir)))


def address_pass_job(spark, tables_dir):
    return address_pass(complete(spark, tables_dir))


def name_pass_job(spark, tables_dir):
    return name_pass(complete(spark, tables_dir))


def union_batches_job(spark, tables_dir):
    return union_batches(complete(spark, tables_dir))


def occurrence_counts_job(spark, tables_dir):
    return occurrence_counts(union_batches(complete(spark, tables_dir)))


def master_build_baseline_job(spark, tables_dir):
    return run_baseline(spark, tables_dir, run_dir(spark, "master_baseline"))


def longest_name_survivor_job(spark, tables_dir):
    return M.longest_name_survivor(_scored(spark, tables_dir))


def levenshtein_pairs_job(spark, tables_dir):
    return M.levenshtein_pairs(_scored(spark, tables_dir))
