"""Tables written by the micro-batches of a stream, one folder per batch.

A ``foreachBatch`` sink may run a batch more than once: after a failure
the stream restarts from its checkpoint and replays every batch whose
commit was not recorded. Writing each batch into its own folder
``<location>/batch_id=<n>`` in overwrite mode makes a replay replace its
earlier attempt instead of adding to it, so the table holds every batch
exactly once whatever the number of attempts.

Readers see the folders as one partitioned Parquet table with a
``batch_id`` column; reading only earlier batches is a partition filter,
so the files of later batches are never opened.

A log whose rows are re-reduced when read (newest version per key) can be
compacted: the reduced rows up to a batch are stored once as a snapshot
under ``<location>/_snapshots/upto=<n>`` (Spark's partition discovery skips
folders starting with ``_``), and later reads combine the newest snapshot
with the batches after it only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchLog:
    """Rows appended by the batches of one stream under ``location``."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    def _exists(self) -> bool:
        jvm, fs = self._fs()
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(self.location)):
            return False
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(self.location + "/batch_id=*/_SUCCESS"))
        return found is not None and len(found) > 0

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store ``df`` as batch ``batch_id``, replacing an earlier attempt."""
        (df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
         .write.mode("overwrite").parquet(f"{self.location}/batch_id={int(batch_id)}"))

    def read(self, before: int | None = None, after: int | None = None) -> DataFrame:
        """All stored rows with their ``batch_id``; only batches with a lower
        id than ``before`` and a higher one than ``after`` when given."""
        with_batch = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        if not self._exists():
            return self.spark.createDataFrame([], with_batch)
        rows = (self.spark.read.schema(with_batch).option("basePath", self.location)
                .parquet(self.location))
        if before is not None:
            rows = rows.where(F.col("batch_id") < F.lit(int(before)))
        if after is not None:
            rows = rows.where(F.col("batch_id") > F.lit(int(after)))
        return rows

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.location)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def latest_snapshot(self) -> int | None:
        """The batch id the newest complete snapshot covers, if any."""
        jvm, fs = self._fs()
        found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{self.location}/_snapshots/upto=*/_SUCCESS"))
        ids = [int(st.getPath().getParent().getName().split("=", 1)[1]) for st in (found or [])]
        return max(ids) if ids else None

    def last_batch(self) -> int | None:
        """The highest stored batch id, if any."""
        if not self._exists():
            return None
        return self.read().agg(F.max("batch_id")).first()[0]

    def read_compacted(self, reduce) -> DataFrame:
        """``reduce`` (a function of a DataFrame of stored rows) over the
        newest snapshot and the batches after it."""
        upto = self.latest_snapshot()
        if upto is None:
            return reduce(self.read().drop("batch_id"))
        snapshot = self.spark.read.schema(self.schema).parquet(f"{self.location}/_snapshots/upto={upto}")
        recent = self.read(after=upto).drop("batch_id")
        return reduce(snapshot.unionByName(recent))

    def compact(self, reduce) -> int | None:
        """Store ``read_compacted(reduce)`` as the snapshot up to the last
        stored batch and return that batch id (``None`` when nothing is
        stored). Each snapshot goes to a new folder, so readers of an
        earlier snapshot are unaffected."""
        upto = self.last_batch()
        if upto is None or upto == self.latest_snapshot():
            return upto
        current = self.read_compacted(reduce)
        (current.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
         .write.mode("overwrite").parquet(f"{self.location}/_snapshots/upto={upto}"))
        return upto
