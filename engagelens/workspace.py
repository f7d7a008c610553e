"""Where jobs write their tables.

Every job writes into a fresh run folder below a shared root, so no job ever
overwrites a path that another plan may still be reading.  The root is the
cluster's ``spark.checkpoint.dir`` (shared storage on a real cluster).  Only a
local session without that setting gets a private temporary root, which is
then also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job output, taken from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster; "
                "job output and checkpoints are written below it"
            )
        root = tempfile.mkdtemp(prefix="engagelens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever storage the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


class Workspace:
    """A run folder holding the tables one job writes."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "run"):
        self.spark = spark
        base = (root or storage_root(spark)).rstrip("/")
        stamp = time.strftime("%Y%m%d-%H%M%S")
        self.dir = f"{base}/engagelens/{name}-{stamp}-{uuid.uuid4().hex[:8]}"

    def path(self, table: str) -> str:
        return f"{self.dir}/{table}"

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> DataFrame:
        """Write a table as Parquet and return a DataFrame reading it back.

        The run folder is new, so by default a table is written once and an
        existing folder is an error rather than something to replace.

        Reading back cuts the lineage: later stages start from the stored
        files instead of recomputing the plan.
        """
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.read(table)

    def write_once(self, df: DataFrame, table: str) -> DataFrame:
        """Write the table unless this run already committed it; return it."""
        if self.committed(table):
            return self.read(table)
        return self.write(df, table)

    def committed(self, table: str) -> bool:
        return path_exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))
