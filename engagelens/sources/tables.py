"""Access to the input tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagelens.sources import schemas


class Tables:
    """Reads ``<folder>/<name>.parquet`` with the declared schema of each table.

    Tables are read lazily; Catalyst prunes columns and pushes filters into
    each scan, so a job touching two columns of a table decodes only those.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        schema = schemas.TABLES.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
