"""Tables that grow by whole batches, each of which appears at once or not at all."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BatchLog:
    """A Parquet table with one folder per BATCH_NO, appended in that order and never rewritten."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path, self.schema = spark, path, schema
        self._paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._paths(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._files.mkdirs(self._paths(path))

    def _batches(self, path: str) -> list[int]:
        names = [status.getPath().getName() for status in self._files.listStatus(self._paths(path))]
        return sorted(int(name.partition("=")[2]) for name in names if name.startswith("BATCH_NO="))

    def last(self) -> int | None:
        """The number of the last stored batch, or None before the first."""
        return max(self._batches(self.path), default=None)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, rows: DataFrame) -> DataFrame:
        """Store the batches of ``rows`` one after the other and return the whole table.

        One job writes all of them beside the table. Each batch then moves into it in a single step, so after a
        stop the earlier batches are complete and the later ones absent. A batch already stored is an error.
        """
        staged = f"{self.path}-{uuid.uuid4().hex[:12]}"
        # By range, a small batch gives one file and a large one is written by several tasks.
        rows.repartitionByRange("BATCH_NO", F.xxhash64(*rows.columns)).write.partitionBy("BATCH_NO").parquet(staged)
        for batch in self._batches(staged):
            target = self._paths(f"{self.path}/BATCH_NO={batch}")
            if self._files.exists(target) or not self._files.rename(self._paths(f"{staged}/BATCH_NO={batch}"), target):
                raise FileExistsError(f"batch {batch} could not be added to {self.path}")
        self._files.delete(self._paths(staged), True)
        return self.read()
