"""Tables kept as committed snapshot folders.

A table that is replaced (a full refresh, a micro-batch upsert) gets a new
snapshot folder ``v=<version>-<attempt>`` instead of being overwritten.  A
snapshot counts once its write committed (Spark's ``_SUCCESS`` marker), so a
reader never sees a half-written folder, a retried write lands in a fresh
attempt folder, and nothing is ever deleted.  Readers take the newest
committed version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class SnapshotTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str | None = None):
        """``schema`` saves looking it up in the files of each snapshot that is read."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def _read(self, *paths: str) -> DataFrame:
        reader = self.spark.read
        return (reader.schema(self.schema) if self.schema else reader).parquet(*paths)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        return jvm, root, root.getFileSystem(conf)

    def committed(self) -> dict[int, str]:
        """Committed snapshot folder of each version (the first attempt that finished)."""
        jvm, root, fs = self._fs()
        if not fs.exists(root):
            return {}
        out: dict[int, str] = {}
        for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            version = int(name[2:].split("-")[0])
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if done and version not in out:
                out[version] = f"{self.folder}/{name}"
        return out

    def versions(self) -> list[int]:
        return sorted(self.committed())

    def has(self, version: int) -> bool:
        return version in self.committed()

    def path(self, version: int) -> str:
        return self.committed()[version]

    def latest_path(self, before: int | None = None) -> str | None:
        done = self.committed()
        vs = [v for v in done if before is None or v < before]
        return done[max(vs)] if vs else None

    def latest(self, before: int | None = None) -> DataFrame | None:
        p = self.latest_path(before)
        return self._read(p) if p else None

    def read_all(self) -> DataFrame | None:
        """Every committed version together (for append-only logs)."""
        paths = [p for _, p in sorted(self.committed().items())]
        return self._read(*paths) if paths else None

    def next_version(self) -> int:
        vs = self.versions()
        return vs[-1] + 1 if vs else 0

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (a no-op read if that version already committed)."""
        if self.has(version):
            return self._read(self.path(version))
        target = f"{self.folder}/v={version:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        return self._read(self.path(version))
