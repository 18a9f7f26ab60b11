"""Baseline near-duplicate removal: rank per address, pair ranks 1 and 2, score, resolve.

Only the first two ranks of each address are ever compared, so the top-2
filter is planned as a window group limit that keeps at most two rows per
address *before* the shuffle; a hot address costs no more than a cold one.
The pair is then formed with ``lead`` over the same partitioning, the names
are scored once in Arrow batches, and the pair is unpivoted with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordforge.functions.similarity import score
from recordforge.operators.blocking import ROW_COLUMNS, SITE_KEY
from recordforge.operators.numbering import number_rows

THRESHOLD = 70
_PAIR_FIELDS = ("ROW_NO", "ENTITY", "ADDRESS", "CITY", "ZIPCODE", "FILE_NAME", "ROW_NUM")


def _site_window():
    return Window.partitionBy(*SITE_KEY).orderBy(F.col("ENTITY").asc(), F.col("FILE_NAME").asc())


def block_rank(rows: DataFrame) -> DataFrame:
    """ROW_NUM 1, 2, 3 ... per (ADDRESS, CITY, ZIPCODE) by ENTITY then FILE_NAME, sources mixed.

    Numbered without a per-address window, so one crowded address does not
    sort in a single task.
    """
    ranked = number_rows(rows, ["ENTITY", "FILE_NAME", "ROW_NO"], "ROW_NUM", group_cols=list(SITE_KEY))
    return ranked.select(*ROW_COLUMNS, F.col("ROW_NUM").cast("int").alias("ROW_NUM"))


def block_top2(rows: DataFrame) -> DataFrame:
    """The rank 1 and rank 2 rows of each address."""
    ranked = rows.withColumn("ROW_NUM", F.row_number().over(_site_window()))
    return ranked.filter("ROW_NUM <= 2").select(*ROW_COLUMNS, F.col("ROW_NUM").cast("int").alias("ROW_NUM"))


def candidate_pairs(top2: DataFrame) -> DataFrame:
    """Pair rank 1 with rank 2 at each address when both come from the same source."""
    w = Window.partitionBy(*SITE_KEY).orderBy("ROW_NUM")
    nxt = F.lead(F.struct(*[F.col(c) for c in _PAIR_FIELDS])).over(w)
    paired = top2.withColumn("_next", nxt).filter(
        (F.col("ROW_NUM") == 1) & F.col("_next").isNotNull() & (F.col("_next.FILE_NAME") == F.col("FILE_NAME")))
    return paired.select(
        *[F.col(c).alias(f"{c}_1") for c in _PAIR_FIELDS],
        *[F.col(f"_next.{c}").alias(f"{c}_2") for c in _PAIR_FIELDS],
    )


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add FUZZY_SCORE = gestalt score of the rank 1 name against the rank 2 name."""
    return pairs.withColumn("FUZZY_SCORE", score(F.col("ENTITY_1"), F.col("ENTITY_2")))


def unpivot_pairs(scored: DataFrame) -> DataFrame:
    """Two member rows per scored pair, each carrying the pair's score."""
    fields = ("FILE_NAME", "ROW_NO", "ENTITY", "ADDRESS", "CITY", "ZIPCODE", "ROW_NUM")
    member = lambda s: F.struct(*[F.col(f"{c}_{s}").alias(c) for c in fields], F.col("FUZZY_SCORE").alias("FUZZY_SCORE"))
    return scored.select(F.inline(F.array(member(1), member(2))))


def pair_survivors(members: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """A score at or above ``threshold`` keeps only the rank 2 member; below it both stay."""
    return members.filter((F.col("FUZZY_SCORE") < threshold) | (F.col("ROW_NUM") == 2)).select(*ROW_COLUMNS)


def fuzzy_dedup(rows: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Baseline near-duplicate removal over a set of match rows."""
    return pair_survivors(unpivot_pairs(score_pairs(candidate_pairs(block_top2(rows)))), threshold)


def longest_name_survivor(scored: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """For each merging pair keep the member with the longer name; ties go to the alphabetically first."""
    merging = scored.filter(F.col("FUZZY_SCORE") >= threshold)
    first_wins = (F.length("ENTITY_1") > F.length("ENTITY_2")) | (
        (F.length("ENTITY_1") == F.length("ENTITY_2")) & (F.col("ENTITY_1") <= F.col("ENTITY_2")))
    pick = lambda c: F.when(first_wins, F.col(f"{c}_1")).otherwise(F.col(f"{c}_2")).alias(c)
    return merging.select(
        F.col("ADDRESS_1").alias("ADDRESS"), F.col("CITY_1").alias("CITY"), F.col("ZIPCODE_1").alias("ZIPCODE"),
        pick("FILE_NAME"), pick("ROW_NO"), pick("ENTITY"))


def levenshtein_pairs(scored: DataFrame) -> DataFrame:
    """Edit distance and normalized edit similarity of each scored pair's names."""
    from recordforge.functions.similarity import levenshtein_similarity
    return scored.select(
        F.col("FILE_NAME_1").alias("FILE_NAME"), "ROW_NO_1", "ROW_NO_2", "ENTITY_1", "ENTITY_2",
        F.levenshtein("ENTITY_1", "ENTITY_2").alias("LEVENSHTEIN"),
        levenshtein_similarity(F.col("ENTITY_1"), F.col("ENTITY_2")).cast("double").alias("LEV_SIMILARITY"),
        "FUZZY_SCORE")
