"""DataFrame-level cleaning: one projection per stage over conformed rows.

Input rows have the common layout ``FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY,
ZIPCODE``. Output keeps every input row; nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordforge.functions import text as X

KEY = ("FILE_NAME", "ROW_NO")
MATCH_COLUMNS = ("FILE_NAME", "ROW_NO", "ENTITY", "ADDRESS", "CITY", "ZIPCODE")


def normalize_text(df: DataFrame, fields=X.FIELDS) -> DataFrame:
    return df.withColumns({f: X.normalize_text(F.col(f)) for f in fields})


def strip_special(df: DataFrame, fields=X.FIELDS) -> DataFrame:
    return df.withColumns({f: X.strip_special(F.col(f)) for f in fields})


def zip5(df: DataFrame, field: str = "ZIPCODE") -> DataFrame:
    return df.withColumn(field, X.zip5(F.col(field)))


def basic_clean(df: DataFrame) -> DataFrame:
    """Baseline cleaning of the four fields: whitespace and case, punctuation, five-character ZIP."""
    return df.withColumns({
        "ENTITY": X.basic_clean_text(F.col("ENTITY")),
        "ADDRESS": X.basic_clean_text(F.col("ADDRESS")),
        "CITY": X.basic_clean_text(F.col("CITY")),
        "ZIPCODE": X.basic_clean_zip(F.col("ZIPCODE")),
    })


def standardize_address(df: DataFrame, rule_list=X.R.ADDRESS_RULES_BASELINE) -> DataFrame:
    """Add CLEAN_ADDRESS: ADDRESS rewritten by the ordered address rules."""
    return X.address_on_frame(df, "ADDRESS", "CLEAN_ADDRESS", rule_list)


def strip_legal_suffix(df: DataFrame, out: str = "STRIPPED_ENTITY") -> DataFrame:
    """Add ``out``: ENTITY after the baseline legal-suffix steps."""
    staged = df.withColumn(out, X.glued_inc(F.col("ENTITY")))
    return X.rules_on_frame(staged, out, out, X.suffix_rules())


def clean_entity(df: DataFrame) -> DataFrame:
    """Add CLEAN_ENTITY: suffixes stripped, then the prefix and pattern brand rules.

    The stripped name is projected first so the long brand chain reads a
    column instead of re-evaluating seventeen regular expressions per test.
    """
    staged = strip_legal_suffix(df, "_stripped")
    staged = staged.withColumn("_branded", X.brand_prefix(F.col("_stripped")))
    return staged.withColumn("CLEAN_ENTITY", X.brand_pattern(F.col("_branded"))).drop("_stripped", "_branded")


def cleaned_rows(conformed: DataFrame, keep=()) -> DataFrame:
    """Baseline cleaned snapshot rows: basic cleaning, CLEAN_ADDRESS and CLEAN_ENTITY (plus ``keep`` columns)."""
    cleaned = clean_entity(standardize_address(basic_clean(conformed)))
    return cleaned.select(*MATCH_COLUMNS, "CLEAN_ADDRESS", "CLEAN_ENTITY", *keep)


def clean_corrected(conformed_raw: DataFrame, keep=()) -> DataFrame:
    """Corrected profile over raw conformed rows (no sentinel rule applied yet), plus ``keep`` columns."""
    base = conformed_raw.select(
        "FILE_NAME", "ROW_NO", *keep,
        X.corrected_text(F.col("ENTITY")).alias("ENTITY"),
        X.corrected_text(F.col("ADDRESS")).alias("ADDRESS"),
        X.corrected_text(F.col("CITY")).alias("CITY"),
        X.corrected_zip(F.col("ZIPCODE")).alias("ZIPCODE"),
    )
    staged = standardize_address(base, X.R.ADDRESS_RULES_CORRECTED)
    staged = staged.withColumn("_stripped", X.corrected_strip_suffix(F.col("ENTITY")))
    staged = staged.withColumn(
        "_branded", X.brand_prefix(F.col("_stripped"), X.R.BRAND_PREFIX_RULES_CORRECTED, whole_words=True))
    staged = staged.withColumn(
        "CLEAN_ENTITY", X.brand_pattern(F.col("_branded"), X.R.BRAND_PATTERN_RULES_CORRECTED, whole_words=True))
    return staged.select(*MATCH_COLUMNS, "CLEAN_ADDRESS", "CLEAN_ENTITY", *keep)


def _present(df: DataFrame):
    return (F.col("CLEAN_ENTITY").isNotNull() & F.col("CLEAN_ADDRESS").isNotNull()
            & F.col("CITY").isNotNull() & F.col("ZIPCODE").isNotNull())


def match_projection(cleaned: DataFrame, keep=()) -> DataFrame:
    """Present CLEAN_ENTITY and CLEAN_ADDRESS as ENTITY and ADDRESS."""
    return cleaned.select(
        "FILE_NAME", "ROW_NO", F.col("CLEAN_ENTITY").alias("ENTITY"), F.col("CLEAN_ADDRESS").alias("ADDRESS"),
        "CITY", "ZIPCODE", *keep)


def complete_rows(cleaned: DataFrame, keep=()) -> DataFrame:
    """The match input: rows with all four cleaned fields present (empty strings count as present)."""
    return match_projection(cleaned.filter(_present(cleaned)), keep)


def incomplete_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(~_present(cleaned))


def null_quarantine(cleaned: DataFrame) -> DataFrame:
    """One row per (record, missing field); a record missing two fields appears twice."""
    projected = match_projection(cleaned)
    tagged = projected.withColumn(
        "FIELD", F.explode(F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in X.FIELDS]))))
    return tagged.select("FIELD", *MATCH_COLUMNS)


def quarantine_incomplete(cleaned: DataFrame) -> DataFrame:
    """Each incomplete record once, with MISSING listing its null fields in field order."""
    projected = match_projection(incomplete_rows(cleaned))
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in X.FIELDS]))
    return projected.withColumn("MISSING", missing)
