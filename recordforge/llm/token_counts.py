"""Token counts with a digest cache: a text is encoded once per tokenizer, however often it occurs."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm.contents import content_keys, single_copies
from recordforge.session import Workspace, path_exists

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _rank_encoder(spec: dict) -> Callable[[str], int] | None:
    """An encoder by merge ranks, for plain byte-level BPE files whose ids follow the order of the merges."""
    model, pre = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
             and not pre.get("add_prefix_space") and not spec.get("normalizer") and not model.get("dropout")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]))
    if not plain:
        return None
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(model["vocab"].get(a + b) != 256 + i for i, (a, b) in enumerate(pairs)):
        return None
    import tiktoken

    letters, added = byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in added}
    encoding = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    return lambda text: len(encoding.encode(text, allowed_special="all"))


@lru_cache(maxsize=1)
def _counter(kind: str, data: bytes) -> Callable[[str], int]:
    if kind == ".model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda text: len(model.encode(text))
    from tokenizers import Tokenizer

    if count := _rank_encoder(json.loads(data)):
        return count
    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def count_tokens(docs: DataFrame, cache_path: str, tokenizer_path: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens`` for every row of ``docs``, counted through the cache at ``cache_path``.

    The cache holds one row per text digest and tokenizer version. Digests it
    lacks are encoded once each and appended, so a later call with the same
    texts encodes nothing. Null texts count as empty: 0 bytes, 0 tokens. Repeated
    rows and null keys each give a row. Special-token strings within a text count
    as the one token that the tokenizer library makes of them.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        data = file.read()
    kind, version = os.path.splitext(tokenizer_path)[1], hashlib.sha256(data).hexdigest()
    work = Workspace(spark, "token_counts")
    keys = work.keep(content_keys(docs, key, text), "keys")
    wanted = keys.groupBy("digest").agg(F.min("key").alias("key"))
    if path_exists(spark, cache_path):
        known = spark.read.parquet(cache_path).filter(F.col("version") == version)
        wanted = wanted.join(known.select("digest"), "digest", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _counter(kind, data)
        for batch in batches:
            counts = [tokens(t.as_py()) for t in batch["text"]]
            yield pa.record_batch([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    misses = single_copies(docs, key, text, wanted).select("digest", "text")
    (misses.mapInArrow(count, "digest string, n_tokens long").withColumn("version", F.lit(version))
     .write.mode("append").parquet(cache_path))
    counts = (spark.read.parquet(cache_path).filter(F.col("version") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return keys.join(counts, "digest").select(F.col("key").alias(key), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    cache = f"{Workspace(spark, 'token_cache').root}/counts"
    counts = count_tokens(docs, cache, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
