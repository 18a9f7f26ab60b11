"""Data-quality profiles and frequency reports over the feeds.

All of these are single-pass aggregations with map-side partial aggregation;
the only data brought to the driver is bounded by a parameter (the sketch
size of the heavy-hitter search) and never by the table size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.functions.text import FIELDS
from recordforge.operators import cleaning as C
from recordforge.plans import baseline as BL
from recordforge.sources import feeds as S

_WS = r"[ \t\n\r\f\x0B\u00A0]"


def unpivot_fields(df: DataFrame, keep=("FILE_NAME",)) -> DataFrame:
    return df.unpivot(list(keep), list(FIELDS), "FIELD", "VALUE")


def quality_profile(raw: DataFrame) -> DataFrame:
    """Per source and field: nulls, placeholders, stray whitespace, special characters, lower case, bad ZIPs."""
    long = unpivot_fields(raw)
    v = F.col("VALUE")
    trimmed = F.regexp_replace(v, f"^{_WS}+|{_WS}+$", "")
    sentinel = v.isNotNull() & F.upper(trimmed).isin("", "NAN")
    real = v.isNotNull() & ~sentinel
    stray = real & v.rlike(f"^{_WS}|{_WS}$|{_WS}{{2}}")
    special = real & v.rlike(r"[^A-Za-z0-9 ]")
    lower = real & v.rlike(r"\p{Ll}")
    bad_zip = real & ~v.rlike(r"^[0-9]{5}\z")
    agg = long.groupBy("FILE_NAME", "FIELD").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(v.isNull()).alias("NULLS"),
        F.count_if(sentinel).alias("SENTINELS"),
        F.count_if(stray).alias("STRAY_SPACE"),
        F.count_if(special).alias("SPECIAL"),
        F.count_if(lower).alias("NOT_UPPER"),
        F.count_if(bad_zip).alias("_bad_zip"))
    return agg.select("FILE_NAME", "FIELD", "ROWS", "NULLS", "SENTINELS", "STRAY_SPACE", "SPECIAL", "NOT_UPPER",
                      F.when(F.col("FIELD") == "ZIPCODE", F.col("_bad_zip")).cast("bigint").alias("BAD_ZIP"))


def source_overlap(rows: DataFrame) -> DataFrame:
    """Cleaned records listed alike by source 1 and source 2, with each source's count."""
    agg = rows.groupBy("ENTITY", "ADDRESS", "CITY", "ZIPCODE").agg(
        F.count_if(F.col("FILE_NAME") == 1).alias("N_SOURCE_1"),
        F.count_if(F.col("FILE_NAME") == 2).alias("N_SOURCE_2"))
    return agg.filter((F.col("N_SOURCE_1") > 0) & (F.col("N_SOURCE_2") > 0))


def frequent_names(stripped: DataFrame, min_count: int = 200) -> DataFrame:
    """Suffix-stripped names occurring in more than ``min_count`` rows across sources."""
    name = F.trim(F.col("STRIPPED_ENTITY"))
    named = stripped.select(name.alias("ENTITY"), "FILE_NAME").filter(
        F.col("ENTITY").isNotNull() & (F.col("ENTITY") != ""))
    agg = named.groupBy("ENTITY").agg(F.count(F.lit(1)).alias("OCCURRENCES"),
                                      F.count_distinct("FILE_NAME").cast("int").alias("N_SOURCES"))
    return agg.filter(F.col("OCCURRENCES") > min_count)


def city_variants(cleaned: DataFrame) -> DataFrame:
    """(ZIP, city spelling) counts for ZIPs spelled with two or more cities."""
    valid = cleaned.filter(F.col("CITY").isNotNull() & (F.col("CITY") != "")
                           & F.col("ZIPCODE").isNotNull() & (F.col("ZIPCODE") != ""))
    pairs = valid.groupBy("ZIPCODE", "CITY").agg(F.count(F.lit(1)).alias("ROWS"))
    multi = pairs.groupBy("ZIPCODE").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("ZIPCODE")
    return pairs.join(multi, "ZIPCODE", "left_semi").select("ZIPCODE", "CITY", "ROWS")


def zip_city_validation(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Rows whose ZIP is unknown, or whose city is not one the ZIP serves."""
    per_zip = places.groupBy("zip").agg(
        F.max_by("city", F.col("is_primary").cast("int")).alias("_primary"),
        F.collect_set("city").alias("_cities"))
    joined = rows.join(per_zip, rows["ZIPCODE"] == per_zip["zip"], "left")
    problem = (F.when(F.col("zip").isNull(), "unknown_zip")
               .when(~F.array_contains(F.col("_cities"), F.col("CITY")), "city_mismatch"))
    return joined.withColumn("PROBLEM", problem).filter(F.col("PROBLEM").isNotNull()).select(
        "FILE_NAME", "ROW_NO", "ZIPCODE", "CITY", "PROBLEM",
        F.when(F.col("PROBLEM") == "city_mismatch", F.col("_primary")).alias("EXPECTED_CITY"))


def approx_distinct_profile(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per source and field."""
    long = unpivot_fields(cleaned.select("FILE_NAME", *FIELDS))
    return long.groupBy("FILE_NAME", "FIELD").agg(
        F.approx_count_distinct("VALUE", rsd).cast("double").alias("DISTINCT_APPROX"))


def approx_frequent_names(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Names holding at least about ``share`` of the rows, with their estimated counts.

    A mergeable sketch tracks ten times as many names as can hold that share,
    which keeps its error far below the share itself.
    """
    most = math.ceil(1 / share)
    found = rows.agg(F.count(F.lit(1)).alias("_rows"),
                     F.expr(f"approx_top_k(ENTITY, {most}, {max(1000, 100 * most)})").alias("top"))
    return (found.select("_rows", F.inline("top")).filter(F.col("count") >= 0.75 * share * F.col("_rows"))
            .select(F.col("item").alias("ENTITY"), F.col("count").cast("double").alias("EST_COUNT")))


# ------------------------------------------------------ (spark, dir) jobs

def quality_profile_job(spark: SparkSession, tables_dir: str):
    return quality_profile(S.ingest_sources(spark, tables_dir, sentinels=False))


def source_overlap_job(spark, tables_dir):
    return source_overlap(BL.complete(spark, tables_dir))


def frequent_names_job(spark, tables_dir):
    return frequent_names(C.strip_legal_suffix(C.basic_clean(S.ingest_sources(spark, tables_dir))))


def city_variants_job(spark, tables_dir):
    return city_variants(C.basic_clean(S.ingest_sources(spark, tables_dir)))


def zip_city_validation_job(spark, tables_dir):
    return zip_city_validation(BL.complete(spark, tables_dir), S.read_table(spark, tables_dir, "zip_places"))


def approx_distinct_profile_job(spark, tables_dir):
    return approx_distinct_profile(C.basic_clean(S.ingest_sources(spark, tables_dir)))


def approx_frequent_names_job(spark, tables_dir):
    return approx_frequent_names(BL.complete(spark, tables_dir))
