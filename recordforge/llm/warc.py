"""WARC archives written and read as streams of payload chunks.

A payload travels as rows of record id and chunk number, so no task holds more
than a chunk of an oversized record besides what its source row holds. Reading
carries the payload's digest and length from chunk to chunk; the last chunk of
a record has those of the whole payload. Equal payloads are stored once:
later records revisit the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordforge.session import Workspace

CHUNK_BYTES = 1 << 20
CHUNKS = ("record_id string, chunk_no int, is_last boolean, record_type string, refers_to string, "
          "payload_bytes long, payload_digest string, data binary")


def planned(pages: DataFrame, least: int = 0, key: str = "page_id", payload: str = "html") -> DataFrame:
    """``key, digest, first``: the smallest key with an equal payload of at least ``least`` bytes.

    Smaller payloads and those whose keys are all null have no ``first``. Null payloads count as empty.
    """
    rows = pages.select(F.col(key).alias("key"), F.sha1(_bytes(payload)).alias("digest"),
                        F.octet_length(_bytes(payload)).alias("size"))
    first = rows.filter(F.col("size") >= least).groupBy("digest").agg(F.min("key").alias("first"))
    return rows.join(first, "digest", "left").select("key", "digest", "first").distinct()


def _bytes(payload: str):
    return F.coalesce(F.col(payload), F.lit("")).cast("binary")


def payload_chunks(pages: DataFrame, plan: DataFrame, chunk_bytes: int = CHUNK_BYTES, key: str = "page_id",
                   url: str = "url", payload: str = "html") -> DataFrame:
    """Every record as rows of one chunk each, in order; a revisit is a single row without data."""
    data = pages.select(F.col(key).alias("_key"), F.col(url).alias("url"), _bytes(payload).alias("payload"))
    data = data.withColumn("_digest", F.sha1("payload"))
    same = F.col("_key").eqNullSafe(F.col("key")) & (F.col("_digest") == F.col("digest"))
    revisit = F.coalesce(F.col("first") != F.col("key"), F.col("first").isNotNull())
    rows = data.join(plan.hint("shuffle_hash"), same).withColumn("size", F.octet_length("payload").cast("long"))
    last = F.when(revisit, 0).otherwise(F.greatest(F.ceil(F.col("size") / chunk_bytes), F.lit(1)) - 1).cast("int")
    return (rows.withColumn("refers_to", F.when(revisit, F.col("first"))).withColumn("last", last)
            .withColumn("chunk_no", F.explode(F.sequence(F.lit(0), "last")))
            .select("key", "url", "digest", "size", "refers_to", "chunk_no", (F.col("chunk_no") == F.col("last")).alias("is_last"),
                    F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)))
                    .otherwise(F.lit(b"")).alias("data")))


def _urn(key: str | None) -> str:
    return "<urn:nameless>" if key is None else f"<urn:record:{key}>"


def _key(urn: str) -> str | None:
    return None if urn == _urn(None) else urn[12:-1]


def _header(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers of a record. A revisit keeps the HTTP header, with the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(row['key'])}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (0 if revisit else row['size'])}"]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m.group()), row["url"]))
    if revisit:
        lines += [f"WARC-Refers-To: {_urn(row['refers_to'])}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write the chunk rows as compressed archives, one per task; returns their paths.

    Each attempt of a task writes a file of its own and only the paths returned
    count, so the result must be stored once and read from there. ``folder`` is a
    URI that all executors reach.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        name, out, packed = f"{uuid.uuid4().hex}.warc.gz", None, None
        for batch in batches:
            for row in batch.to_pylist():
                out = out or target.open_output_stream(f"{root}/{name}", compression=None)
                if row["chunk_no"] == 0:
                    packed = zlib.compressobj(3, wbits=31)  # a compressed member of its own for each record
                    out.write(packed.compress(_header(row, date)))
                out.write(packed.compress(row["data"]))
                if row["is_last"]:
                    out.write(packed.compress(b"\r\n\r\n") + packed.flush())
        if out:
            out.close()
            yield pa.record_batch([[f"{folder}/{name}"]], ["path"])

    return chunks.mapInArrow(write, "path string")


def _fields(stream) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def record_chunks(stream, with_data: bool, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Rows of ``CHUNKS`` for each record of an open archive."""
    while stream.readline():
        head = _fields(stream)
        start = stream.readline()
        http = _fields(stream)
        revisit = head["warc-type"] == "revisit"
        row = {"record_id": _key(head["warc-record-id"]), "record_type": head["warc-type"],
               "refers_to": _key(head["warc-refers-to"]) if revisit else None}
        left, number, digest = int(http["content-length"]), 0, hashlib.sha1()
        if revisit:
            yield row | {"chunk_no": 0, "is_last": True, "payload_bytes": left, "data": None,
                         "payload_digest": head["warc-payload-digest"].removeprefix("sha1:")}
        size = 0
        while not revisit and (left or not number):
            data = stream.read(min(left, chunk_bytes))
            if len(data) < min(left, 1):
                raise EOFError(f"record {row['record_id']} ends early after {start!r}")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield row | {"chunk_no": number, "is_last": not left, "payload_bytes": size, "data": data if with_data else None,
                         "payload_digest": base64.b32encode(digest.digest()).decode()}
            number += 1
        stream.read(4)


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """``CHUNKS`` rows of all records in the archives at ``path``; ``data`` is null if not asked for."""
    fields = ["record_id", "chunk_no", "is_last", "record_type", "refers_to", "payload_bytes", "payload_digest", "data"]
    kinds = [pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(fields, kinds)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                source, path = fs.FileSystem.from_uri(uri)
                rows, held = [], 0
                with source.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in record_chunks(stream, with_data):
                        rows.append(row)
                        held += 200 + len(row["data"] or b"")
                        if held > 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.mapInArrow(read, CHUNKS)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to archives and read back: length and digest of its payload, and which page it repeats."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    work = Workspace(spark, "warc")
    chunks = payload_chunks(pages, work.keep(planned(pages), "plan"))
    archives = work.keep(write_archives(chunks, f"{work.root}/archives"), "manifest")
    paths = archives.repartition(max(1, archives.count()))
    return read_archives(paths, with_data=False).filter("is_last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
