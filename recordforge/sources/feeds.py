"""Reading source feeds and writing results.

A feed is one file (or directory) per source with a row number and four text
fields. Each source is described by a :class:`SourceSpec`, so any number of
sources with their own column names can be conformed onto the common layout
``FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY, ZIPCODE``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge.functions.text import FIELDS, null_sentinels


@dataclass(frozen=True)
class SourceSpec:
    """One source: its number, table name and its own names for row number and the four fields."""

    source_id: int
    table: str
    columns: tuple[str, str, str, str, str]

    @property
    def schema(self) -> T.StructType:
        """Declared schema: the row number is BIGINT, every text field a string."""
        row_no, *text = self.columns
        return T.StructType([T.StructField(row_no, T.LongType(), True), *self.text_schema.fields])

    @property
    def text_schema(self) -> T.StructType:
        """The four text fields alone, as CSV files hold them."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns[1:]])


FEED_ONE = SourceSpec(1, "feed_one", ("row_no", "name1", "address1", "city1", "zip1"))
FEED_TWO = SourceSpec(2, "feed_two", ("row_no", "name2", "address2", "city2", "zip2"))
FEED_THREE = SourceSpec(3, "feed_three", ("row_no", "name3", "address3", "city3", "zip3"))
DEFAULT_SOURCES = (FEED_ONE, FEED_TWO)

CONFORMED_SCHEMA = T.StructType(
    [T.StructField("FILE_NAME", T.IntegerType(), False), T.StructField("ROW_NO", T.LongType(), True)]
    + [T.StructField(f, T.StringType(), True) for f in FIELDS]
)

MASTER_CSV_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType(), True)]
    + [T.StructField(f, T.StringType(), True) for f in FIELDS]
    + [T.StructField("FILE_NAME", T.IntegerType(), True), T.StructField("COUNT_OCCURRENCES", T.LongType(), True)]
)

def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


def read_feed(spark: SparkSession, tables_dir: str, spec: SourceSpec) -> DataFrame:
    """Read a Parquet feed with its declared all-text schema."""
    return spark.read.schema(spec.schema).parquet(table_path(tables_dir, spec.table))


#: Nothing is trimmed, quotes are doubled, null is nothing at all and an empty text is two quotes.
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "",
              "emptyValue": '""'}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header under a declared schema.

    A header that names other columns is an error. Short records get nulls in
    their last fields; quoted fields may hold commas, doubled quotes and line breaks.
    """
    # The reader takes an empty text for null, so it reads two quotes as a mark that no text holds.
    empty = "\ue000empty\ue000"
    rows = (spark.read.schema(schema).options(**CSV_FORMAT | {"emptyValue": empty})
            .option("header", True).option("enforceSchema", False).option("multiLine", True).csv(path))
    return rows.select([F.when(F.col(c) != empty, F.col(c)).when(F.col(c) == empty, "").alias(c) for c in rows.columns])


def write_csv_feed(rows: DataFrame, path: str, mode: str, short_records: bool = False) -> None:
    """Write or append text columns as CSV with a header.

    ``short_records`` leaves out null fields at the end of a record, though never all of it.
    """
    if not short_records:
        rows.write.mode(mode).options(**CSV_FORMAT).option("header", True).csv(path)
        return
    columns = rows.columns
    line = F.to_csv(F.struct(*columns[:2]), CSV_FORMAT)
    line = F.when(F.col(columns[0]).isNotNull() & F.col(columns[1]).isNull(), F.to_csv(F.struct(columns[0]), CSV_FORMAT)).otherwise(line)
    for last in range(2, len(columns)):
        line = F.when(F.col(columns[last]).isNotNull(), F.to_csv(F.struct(*columns[:last + 1]), CSV_FORMAT)).otherwise(line)
    # The low bits of the generated id count the rows of a partition, and each partition is one file.
    starts_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    header = F.lit(",".join(columns) + "\n")
    rows.select(F.concat(F.when(starts_file, header).otherwise(F.lit("")), line)).write.mode(mode).text(path)


class FeedChanged(RuntimeError):
    """Raised when records read back differ from those written."""


def csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str, specs=(FEED_ONE, FEED_TWO, FEED_THREE)) -> DataFrame:
    """Store every feed as CSV in two goes, read it back and make sure that no record changed.

    The last source is written with short records. Returns ``FILE_NAME`` and the four fields as read.
    """
    parts = []
    for spec in specs:
        names = spec.columns[1:]
        feed, path = read_feed(spark, tables_dir, spec), f"{out_dir}/{spec.table}"
        first = F.coalesce(F.pmod(F.xxhash64("row_no"), F.lit(2)), F.lit(0)) == 0
        for half, mode in ((first, "overwrite"), (~first, "append")):
            write_csv_feed(feed.filter(half).select(*names), path, mode, short_records=spec is specs[-1])
        read, rows = csv_scan(spark, path, spec.text_schema), feed.select(*names)
        if not read.exceptAll(rows).isEmpty() or not rows.exceptAll(read).isEmpty():
            raise FeedChanged(f"{spec.table} differs after writing it to {path} and reading it back")
        parts.append(read.select(F.lit(spec.source_id).alias("FILE_NAME"),
                                 *[F.col(c).alias(n) for c, n in zip(names, ("NAME", "ADDRESS", "CITY", "ZIP"))]))
    return union_sources(parts)


def conform_source(raw: DataFrame, spec: SourceSpec, sentinels: bool = True) -> DataFrame:
    """Map a feed's own columns, by position, onto the common layout and tag the source."""
    row_no, *text = raw.columns[:5]
    fields = [null_sentinels(F.col(c)) if sentinels else F.col(c) for c in text]
    return raw.select(
        F.lit(spec.source_id).cast("int").alias("FILE_NAME"),
        F.col(row_no).cast("bigint").alias("ROW_NO"),
        *[f.alias(name) for f, name in zip(fields, FIELDS)],
    )


def union_sources(frames) -> DataFrame:
    """UNION ALL of conformed sources, repeated records kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def ingest_sources(spark: SparkSession, tables_dir: str, specs=DEFAULT_SOURCES, sentinels: bool = True) -> DataFrame:
    """Read every source, conform it and stack them; one row per feed row."""
    return union_sources([conform_source(read_feed(spark, tables_dir, s), s, sentinels) for s in specs])


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows out anew where their files make fewer tasks than can run at once.

    Cleaning takes far longer than reading, and a feed that arrives as one unsplittable file
    would be cleaned by one task. Feeds of many files stay where they are.
    """
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(tasks) if rows.rdd.getNumPartitions() < tasks else rows


# ------------------------------------------------------------------ sinks

def write_table(df: DataFrame, path: str, file_format: str = "parquet", mode: str = "overwrite",
                single_file: bool = False, partition_by=None) -> None:
    """Write Parquet or CSV (with a header) in overwrite or append mode.

    ``single_file`` merges the output into one part, for small exports only.
    """
    if file_format not in ("csv", "parquet"):
        raise ValueError("file_format must be 'csv' or 'parquet'")
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if file_format == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.parquet(path)
