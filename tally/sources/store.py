"""Stored tables: where jobs write their intermediate and final tables.

A job is given an output location (a folder on shared storage). Each table
it stores becomes a Parquet directory ``<location>/<name>`` written with
``mode("overwrite")``, so rerunning a job replaces its tables instead of
appending to them, and a lost executor's tasks are simply retried by the
writer's commit protocol.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast ``df``'s columns by position to ``schema``."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"query has {len(df.columns)} columns, schema declares {len(schema.fields)}")
    renamed = df.toDF(*[f.name for f in schema.fields])
    return renamed.select(*[renamed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class TableStore:
    """Parquet tables under one folder, replaced on every write."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def write(self, df: DataFrame, name: str, schema: T.StructType | None = None,
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Store ``df`` as table ``name`` (replacing any earlier one) and
        return the stored rows, read back."""
        if schema is not None:
            df = conform(df, schema)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has(self, name: str) -> bool:
        """Whether table ``name`` was stored completely."""
        done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_SUCCESS")
        return done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def materialize(df: DataFrame, name: str, schema: T.StructType | None = None,
                location: str | None = None) -> DataFrame:
    """Create or replace catalog table ``name`` from ``df``, renaming and
    casting its columns by position to ``schema``; returns the stored table.

    With ``location`` the table's files live there (an external table);
    otherwise in the session's warehouse folder. Overwrite mode replaces
    the table, so a rerun leaves one copy."""
    if schema is not None:
        df = conform(df, schema)
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)
