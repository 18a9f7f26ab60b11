"""Content addressing: one digest per text, and one copy of each text that still needs work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest(text: str):
    """SHA-256 of a text; a null counts as the empty text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def content_keys(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``digest`` and ``n_bytes`` of every row."""
    return docs.select(F.col(key).alias("key"), digest(text).alias("digest"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))


def single_copies(docs: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """The texts of the ``wanted`` digests, each from one row only.

    ``wanted`` names that row by ``digest`` and ``key``; its other columns are kept.
    Joining on both spreads the copies of a frequent text over all partitions,
    and the rows holding text are streamed past the small side, not sorted.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       digest(text).alias("_digest"))
    same = (F.col("_digest") == F.col("digest")) & F.col("_key").eqNullSafe(F.col("key"))
    return rows.join(wanted.hint("shuffle_hash"), same).drop("_key", "_digest")
