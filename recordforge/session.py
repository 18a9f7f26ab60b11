"""Session helpers: a configured local session, shared work folders and lineage cuts.

Intermediate tables go under the shared folder the cluster names in
``spark.checkpoint.dir``; on a cluster the library never invents a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "recordforge", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with AQE (coalescing and skew-join splitting) on and the UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a temporary folder; on a cluster a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        # One process does all the work here, so its own temporary folder is shared by definition.
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="recordforge-"))
        return spark.conf.get("spark.checkpoint.dir")
    raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for intermediate tables")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/recordforge/{name}-{uuid.uuid4().hex[:12]}"


def lineage_cut(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Later stages then neither recompute nor re-plan it, and a lost executor
    costs a re-read of the written files instead of a recomputation. One job
    computes and writes the data, and the columnar copy supports pruning.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class Workspace:
    """Intermediate tables of one run, in a fresh shared folder; each can be dropped once no later step reads it."""

    def __init__(self, spark: SparkSession, name: str, parent: str | None = None):
        self.spark = spark
        self.root = f"{parent}/{name}-{uuid.uuid4().hex[:12]}" if parent else run_dir(spark, name)

    def keep(self, df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
        """Write ``df`` as table ``name`` and read it back."""
        df.write.mode("errorifexists").option("compression", codec).parquet(f"{self.root}/{name}")
        return self.spark.read.parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote with ``keep``."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
