"""Sequential numbering that does not funnel a group through one task.

``row_number()`` over a window sends every row of a partition key to one
task, and a global ``row_number()`` sends the whole table to one task. Here the
rows are range-partitioned on the group *and* order columns, so one hot group
spreads over many partitions. Rows are numbered within each partition's slice
of a group; a one-row-per-partition summary gives every group the count of
its rows in earlier partitions, and that offset is added back through a
broadcast join. The summary is bounded by the partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge.session import lineage_cut

_PID, _SEQ, _LOCAL, _OFFSET, _G = "_nb_pid", "_nb_seq", "_nb_local", "_nb_offset", "_nb_group"


def number_rows(df: DataFrame, order_cols, out_col: str, group_cols=(), num_partitions: int | None = None,
                descending=()) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each group, in ascending ``order_cols`` (nulls first).

    With no ``group_cols`` the numbering is global (dense IDs 1..N). Rows whose
    group and order values are all equal may be numbered in either order, so
    pass a tie-breaker among ``order_cols`` when the result must be stable.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    source = df
    if not group_cols:
        source = df.withColumn(_G, F.lit(0))
        group_cols = [_G]
    keys = group_cols + list(order_cols)
    sort_exprs = [F.col(k).desc_nulls_last() if k in descending else F.col(k).asc_nulls_first() for k in keys]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = source.repartitionByRange(n, *sort_exprs).sortWithinPartitions(*sort_exprs)
    in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1  # the low bits count a partition's rows
    placed = ranged.withColumn(_PID, F.spark_partition_id()).withColumn(_SEQ, in_partition)
    if source is df:
        slice_ = Window.partitionBy(_PID, *group_cols).orderBy(_SEQ)
        placed = lineage_cut(placed, "placed").withColumn(_LOCAL, F.row_number().over(slice_).cast("bigint"))
    else:
        placed = placed.withColumn(_LOCAL, F.col(_SEQ))
    local = lineage_cut(placed, "numbered")

    gstruct = F.struct(*[F.col(c) for c in group_cols])
    summary = (local.groupBy(_PID)
               .agg(F.min_by(gstruct, F.col(_SEQ)).alias("first"), F.max_by(gstruct, F.col(_SEQ)).alias("last"),
                    F.max_by(F.col(_LOCAL), F.col(_SEQ)).alias("last_local"))
               .orderBy(_PID).collect())
    offsets = []
    carry_key, carry_count = None, 0
    for row in summary:
        first, last = tuple(row["first"]), tuple(row["last"])
        if carry_count and first == carry_key:
            offsets.append((row[_PID], *first, carry_count))
            if last == first:
                carry_count += row["last_local"]
                continue
        carry_key, carry_count = last, row["last_local"]

    fields = [T.StructField(_PID, T.IntegerType())] + [
        T.StructField(c, source.schema[c].dataType) for c in group_cols] + [T.StructField(_OFFSET, T.LongType())]
    offset_df = spark.createDataFrame(offsets, T.StructType(fields))
    cond = F.col(f"l.{_PID}") == F.col(f"o.{_PID}")
    for c in group_cols:
        cond = cond & F.col(f"l.{c}").eqNullSafe(F.col(f"o.{c}"))
    joined = local.alias("l").join(F.broadcast(offset_df.alias("o")), cond, "left")
    numbered = joined.select(
        "l.*", (F.col(f"l.{_LOCAL}") + F.coalesce(F.col(f"o.{_OFFSET}"), F.lit(0))).alias(out_col))
    return numbered.drop(_PID, _SEQ, _LOCAL, *([_G] if _G in numbered.columns else []))
