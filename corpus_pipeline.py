"""Prepares a corpus for training: drops toxic texts, near duplicates and benchmark leaks, masks secrets, encodes the rest.

Each stage takes the documents that the one before kept, and is written before the next reads it.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm import byte_bpe, decontamination, jaccard_join, secrets, toxicity
from recordforge.llm.contents import digest
from recordforge.session import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are probably toxic, by the labels outside the held-out fold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~toxicity.held_out("doc_id"))
    model = toxicity.learn(docs, labels)
    return toxicity.score(docs, model, toxicity="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Documents without words stay. Rows that repeat an id count as one document and stay or go together.
    """
    groups = jaccard_join.similar_groups(docs.select("doc_id", "text"))
    gone = groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).filter("doc_id <> first").select("doc_id")
    return docs.join(Workspace(spark, "near_duplicates").keep(gone, "gone"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark, of twelve words or more.

    A shorter benchmark text, such as a name, may stand in any document.
    """
    found = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), least=12)
    leaks = found.filter("n_words >= 12").select("doc_id").distinct()
    return docs.join(Workspace(spark, "decontamination").keep(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets within texts by a mask and counts their characters anew; every document stays."""
    work = Workspace(spark, "masking")
    found = secrets.scan_secrets(docs, f"{work.root}/ledger").filter(F.size("spans") > 0).distinct()
    found = work.keep(found.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "spans"), "found")
    rows = docs.join(found, docs["doc_id"].eqNullSafe(F.col("_id")) & (digest("text") == F.col("_digest")), "left")
    masked = rows.withColumn("_text", F.when(F.col("spans").isNotNull(), secrets.redact("text", "spans")).otherwise(F.col("text")))
    length = F.when(F.col("spans").isNotNull(), F.char_length("_text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).withColumn("text", F.col("_text")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of every text and their number; an error if decoding does not restore a text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.round_trip(docs, ranks, decoded="_decoded")
    same = F.col("_decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ids = F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("a text is not restored by decoding its tokens")).cast("array<int>"))
    return rows.withColumn("ids", ids).withColumn("n_tokens", F.size("ids")).drop("_decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = Workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, sf_dir), f"stage_{number}")
        if number:
            work.drop(f"stage_{number - 1}")
    return docs
