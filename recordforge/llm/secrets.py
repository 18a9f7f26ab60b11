"""Secret scanning over versioned files with a ledger of what has been scanned.

Every version of every path is addressed by its content. The ledger records
which rule versions have run on which content, so each content is scanned once
per rule version, and findings are joined back to all paths that hold it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.llm.contents import content_keys, single_copies
from recordforge.session import Workspace, path_exists


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are findings."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASIC_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Published token formats of common services, and key files.
FORMAT_RULES = (
    # Up to the END line, headers of encrypted keys included; a key that is cut off, up to its last line.
    Rule("private_key", r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----(?:(?:(?!-----BEGIN)[\sA-Za-z0-9+/=:,-])*?-----END \1PRIVATE KEY-----|(?:\s+[A-Za-z0-9-]+: [^\n]*)*(?:\s+[A-Za-z0-9+/=]{16,})*)"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASIC_RULES + FORMAT_RULES
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def find_spans(text: str, rules: list[Rule]) -> list[dict]:
    """Findings of each rule from left to right, in code points."""
    return [{"start": m.start(), "end": m.end(), "version": rule.version}
            for rule in rules for m in re.finditer(rule.pattern, text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least]


def scan_secrets(files: DataFrame, ledger_path: str, key: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``key``, content ``digest`` and ``spans`` (sorted by start, then rule) of every row of ``files``.

    A row is one version of one path. Content and rule versions already in the
    ledger at ``ledger_path`` are not scanned again. Null texts count as empty
    and have no spans; repeated rows and null keys each give a row.
    """
    spark = files.sparkSession
    by_version = {rule.version: rule for rule in rules}
    versions = F.array(*[F.lit(v) for v in by_version])
    keys = Workspace(spark, "secrets").keep(content_keys(files, key, text).drop("n_bytes"), "keys")
    wanted = keys.groupBy("digest").agg(F.min("key").alias("key")).withColumn("versions", versions)
    if path_exists(spark, ledger_path):
        done = (spark.read.parquet(ledger_path)
                .groupBy("digest").agg(F.flatten(F.collect_set("versions")).alias("done")))
        wanted = (wanted.join(done, "digest", "left")
                  .withColumn("versions", F.array_except("versions", F.coalesce("done", F.array().cast("array<string>"))))
                  .drop("done").filter(F.size("versions") > 0))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("version", pa.string())]))
        for batch in batches:
            spans = [find_spans(t.as_py(), [by_version[v] for v in todo.as_py()])
                     for t, todo in zip(batch["text"], batch["versions"])]
            yield pa.record_batch([batch["digest"], batch["versions"], pa.array(spans, kind)],
                                  ["digest", "versions", "spans"])

    unseen = single_copies(files, key, text, wanted).select("digest", "versions", "text")
    (unseen.mapInArrow(scan, "digest string, versions array<string>, spans array<struct<start:int,end:int,version:string>>")
     .write.mode("append").parquet(ledger_path))
    current = F.filter(F.flatten(F.collect_set("spans")), lambda s: F.array_contains(versions, s["version"]))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    named = F.transform(F.array_distinct("spans"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(versions, s["version"]).cast("int").alias("rank"), s["end"].alias("end"),
        F.element_at(kinds, F.array_position(versions, s["version"]).cast("int")).alias("kind")))
    found = (spark.read.parquet(ledger_path).filter(F.size("spans") > 0)
             .groupBy("digest").agg(current.alias("spans")).select("digest", F.array_sort(named).alias("spans")))
    return keys.join(found, "digest", "left").select(
        F.col("key").alias(key), "digest", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def redact(text: str, spans: str, mask: str = "[SECRET]"):
    """``text`` with every span of the column ``spans`` replaced by ``mask``; overlapping spans become one mask."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state, span):
        fresh = span["start"] >= state["at"]
        kept = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.when(fresh, F.concat(state["out"], kept, F.lit(mask))).otherwise(state["out"]).alias("out"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, step,
                       lambda s: F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, F.length(text))))


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document: counts per basic rule, a digest of the basic spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scan_secrets(docs, f"{Workspace(spark, 'secret_ledger').root}/ledger")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("spans", lambda s: s["rank"] <= len(BASIC_RULES))
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in BASIC_RULES],
                        F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
