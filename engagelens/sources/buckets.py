"""Tables that a change rewrites only in part.

A table is split by key into a fixed number of buckets, each a folder of Parquet
files.  A change writes new folders for the buckets it touches and then a new
index, which names the folder of every bucket.  The index is what readers follow,
so they see all of a change or nothing, and files of other buckets stay as they
are.  Nothing is overwritten or deleted.  One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.sources.snapshots import SnapshotTable
from engagelens.workspace import path_exists

BUCKETS = 64
INDEX = "bucket int, path string, source string"


class BucketTable:
    """Rows of ``schema`` in buckets of the column ``by``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, by: str = "bvid", buckets: int = BUCKETS):
        self.spark, self.folder, self.schema, self.by, self.buckets = spark, folder.rstrip("/"), schema, by, buckets
        self.index = SnapshotTable(spark, f"{self.folder}/index", INDEX)

    def bucket(self, column: str | None = None) -> Column:
        return F.pmod(F.xxhash64(column or self.by), F.lit(self.buckets)).cast("int")

    def entries(self) -> dict[int, tuple[str | None, str | None]]:
        """For each bucket its folder (none if it is empty) and the folder it was derived from."""
        latest = self.index.latest()
        return {} if latest is None else {r.bucket: (r.path, r.source) for r in latest.collect()}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows of some buckets, by default of all."""
        paths = [path for b, (path, _) in sorted(self.entries().items()) if path and (buckets is None or b in buckets)]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, sources: dict[int, str | None]) -> None:
        """Make ``rows`` the whole content of the buckets that ``sources`` names."""
        target = f"{self.folder}/rows/{uuid.uuid4().hex}"
        columns = self.spark.createDataFrame([], self.schema).columns
        # Rebalancing divides a bucket that holds a popular key.
        placed = rows.select(*columns, self.bucket().alias("bucket")).hint("rebalance", "bucket")
        placed.write.partitionBy("bucket").parquet(target)
        entries = self.entries()
        for bucket, source in sources.items():
            path = f"{target}/bucket={bucket}"
            entries[bucket] = (path if path_exists(self.spark, path) else None, source)
        index = self.spark.createDataFrame([(b, *entry) for b, entry in sorted(entries.items())], INDEX)
        self.index.write(index.coalesce(1), self.index.next_version())

    def upsert(self, rows: DataFrame, key: str, newest: str) -> list[int]:
        """Store rows that are new or newer than the stored row of the same key; returns the buckets rewritten.

        ``rows`` hold each key once.  A null in ``newest`` counts as oldest.  Applying
        the same rows again, or rows in another order, ends in the same table.
        """
        columns = self.spark.createDataFrame([], self.schema).columns
        staged = f"{self.folder}/arrived/{uuid.uuid4().hex}"
        if self.entries():
            # The stored keys are cut to those that arrive, so few new rows don't shuffle a large table.
            rows.select(*columns).write.parquet(f"{staged}/all")
            arrived = self.spark.read.schema(self.schema).parquet(f"{staged}/all")
            held = self.read().select(key, F.col(newest).alias("_held"), self.bucket().alias("_from"))
            held = held.join(arrived.select(key), key, "left_semi")
            later = F.col("_from").isNull() | F.coalesce(F.col(newest) > F.col("_held"), F.col(newest).isNotNull() & F.col("_held").isNull())
            fresh = arrived.join(held, key, "left").where(later).select(*columns, "_from")
        else:
            fresh = rows.select(*columns, F.lit(None).cast("int").alias("_from"))
        fresh.write.parquet(f"{staged}/fresh")
        fresh = self.spark.read.schema(f"{self.schema}, _from int").parquet(f"{staged}/fresh")
        moves = fresh.select(F.explode(F.array(self.bucket(), "_from")).alias("b")).where("b is not null").distinct()
        touched = sorted(r.b for r in moves.collect())
        if touched:
            kept = self.read(touched).join(fresh.select(key), key, "left_anti")
            self.replace(kept.unionByName(fresh.select(*columns)), dict.fromkeys(touched))
        return touched

    def follow(self, source: BucketTable, derive: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Derive the buckets whose rows changed in ``source``; returns those.

        Each bucket remembers the folder it came from, so a run that stopped
        between the two tables is made up for by the next one.
        """
        mine = self.entries()
        stale = {b: path for b, (path, _) in source.entries().items() if b not in mine or mine[b][1] != path}
        if stale:
            self.replace(derive(source.read(list(stale))), stale)
        return sorted(stale)
