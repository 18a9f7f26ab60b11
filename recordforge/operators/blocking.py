"""Blocking: address blocks, name blocks and exact duplicates of the match input.

An address block is the set of match rows sharing (ADDRESS, CITY, ZIPCODE,
FILE_NAME); a name block shares (ENTITY, CITY, ZIPCODE, FILE_NAME). Block
sizes are computed by aggregation, which combines map-side before the
shuffle, and joined back to the rows; a block holding a large share of the
data then becomes a skewed join partition that adaptive execution splits,
instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = ("ENTITY", "ADDRESS", "CITY", "ZIPCODE", "FILE_NAME")
ADDRESS_KEY = ("ADDRESS", "CITY", "ZIPCODE", "FILE_NAME")
NAME_KEY = ("ENTITY", "CITY", "ZIPCODE", "FILE_NAME")
SITE_KEY = ("ADDRESS", "CITY", "ZIPCODE")
ROW_COLUMNS = ("FILE_NAME", "ROW_NO", "ENTITY", "ADDRESS", "CITY", "ZIPCODE")


def record_counts(rows: DataFrame) -> DataFrame:
    """Distinct records with the number of rows behind each (``_n_record``)."""
    return rows.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("_n_record"))


def block_counts(rows: DataFrame) -> DataFrame:
    """One row per address block and per name block with its row count."""
    recs = record_counts(rows)
    addr = recs.groupBy(*ADDRESS_KEY).agg(F.sum("_n_record").alias("ROWS")).select(
        F.lit("address").alias("KEY_KIND"), F.lit(None).cast("string").alias("ENTITY"), *ADDRESS_KEY, "ROWS")
    name = recs.groupBy(*NAME_KEY).agg(F.sum("_n_record").alias("ROWS")).select(
        F.lit("name").alias("KEY_KIND"), "ENTITY", F.lit(None).cast("string").alias("ADDRESS"),
        "CITY", "ZIPCODE", "FILE_NAME", "ROWS")
    return addr.unionByName(name).select("KEY_KIND", "ENTITY", "ADDRESS", "CITY", "ZIPCODE", "FILE_NAME", "ROWS")


def with_block_size(rows: DataFrame, key, out: str) -> DataFrame:
    """Annotate each row with the row count of its block on ``key``."""
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias(out))
    return rows.join(sizes, list(key), "inner")


def _select_rows(df: DataFrame) -> DataFrame:
    return df.select(*ROW_COLUMNS)


def address_singletons(rows: DataFrame) -> DataFrame:
    """Rows alone in their address block."""
    return _select_rows(with_block_size(rows, ADDRESS_KEY, "_n").filter("_n = 1"))


def address_collisions(rows: DataFrame) -> DataFrame:
    """Every row of an address block with two or more rows, exact copies included."""
    return _select_rows(with_block_size(rows, ADDRESS_KEY, "_n").filter("_n > 1"))


def name_collisions(rows: DataFrame) -> DataFrame:
    """Every row of a name block with two or more rows."""
    return _select_rows(with_block_size(rows, NAME_KEY, "_n").filter("_n > 1"))


def exact_duplicates(rows: DataFrame) -> DataFrame:
    """One row per record that occurs in two or more input rows."""
    return record_counts(rows).filter("_n_record > 1").select(*RECORD)


def residual_by(rows: DataFrame, key) -> DataFrame:
    """Rows sharing ``key`` with others that are not exact repeats, in one pass over the rows.

    Record counts are aggregated once; block sizes are summed over those
    distinct records, and both are joined back to the rows together.
    """
    recs = record_counts(rows)
    sizes = recs.groupBy(*key).agg(F.sum("_n_record").alias("_n_block"))
    flagged = recs.filter("_n_record = 1").join(sizes.filter("_n_block > 1"), list(key), "inner").select(*RECORD)
    return _select_rows(rows.join(flagged, list(RECORD), "left_semi"))


def address_residual(rows: DataFrame) -> DataFrame:
    return residual_by(rows, ADDRESS_KEY)


def name_residual(rows: DataFrame) -> DataFrame:
    return residual_by(rows, NAME_KEY)
