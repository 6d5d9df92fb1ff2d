"""Structured Streaming jobs over the warehouse query history, which
arrives as repeated snapshots.

- ``query_history_latest``: upsert each fetched batch into the current
  table, one row per query, newest snapshot winning;
- ``history_hourly_stream``: per start hour and compute size, finished
  queries, failures and mean time, where a query's newer snapshot replaces
  its earlier contribution however late it arrives;
- ``history_watermark_windows``: the same hourly counts over final
  snapshots with a lateness bound, so the state stays bounded and rows
  arriving too late are dropped.

Batches are stored per batch id (see :class:`tally.sources.batch_log.BatchLog`),
so a replayed batch replaces its earlier attempt and a restart resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators.history import latest_snapshots
from tally.session import fresh_location
from tally.sources.batch_log import BatchLog
from tally.sources.tables import HISTORY_SCHEMA, stream_path
from tally.streaming.feed_streams import event_time, hour_of
from tally.streaming.runner import file_stream, run_available

WINDOW_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampNTZType()), T.StructField("queries", T.LongType()),
    T.StructField("failed", T.LongType()), T.StructField("mean_milli", T.DoubleType()),
])


def _history(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, source, HISTORY_SCHEMA, max_files)


def _failed(status: Column) -> Column:
    return status.startswith("FAILED")


# ---------------------------------------------------------------- upsert


def _upsert(spark: SparkSession, source: str, output: str, max_files: int | None, name: str) -> BatchLog:
    """Store each batch's newest snapshot per query under
    ``output/snapshots``."""
    snapshots = BatchLog(spark, f"{output}/snapshots", HISTORY_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(latest_snapshots(batch), batch_id)

    run_available(_history(spark, source, max_files), process, f"{output}/checkpoint", name)
    return snapshots


def run_query_history_latest(spark: SparkSession, source: str, output: str,
                             max_files: int | None = None) -> DataFrame:
    """Upsert each fetched batch into the current history table under
    ``output/snapshots``: a batch stores its newest snapshot per query, and
    the table is the newest stored snapshot per query (greatest
    ``fetched_at``, a final status beating ``RUNNING`` on a tie). Returns
    the table, all columns."""
    return _upsert(spark, source, output, max_files, "query_history_latest").read_compacted(_current)


def _current(rows: DataFrame) -> DataFrame:
    return latest_snapshots(rows).select(*HISTORY_SCHEMA.fieldNames())


def compact_history(spark: SparkSession, output: str) -> int | None:
    """Store the current history table of ``output`` as a snapshot, so later
    reads skip the batches it covers; returns the last batch id it covers."""
    return BatchLog(spark, f"{output}/snapshots", HISTORY_SCHEMA).compact(_current)


def query_history_latest(spark: SparkSession, folder: str) -> DataFrame:
    return run_query_history_latest(spark, stream_path(folder, "query_history"),
                                    fresh_location(spark, "query_history_latest"))


# ------------------------------------------------------- hourly summary


def run_history_hourly_stream(spark: SparkSession, source: str, output: str,
                              max_files: int | None = None) -> DataFrame:
    """Per start hour and compute size over each query's latest snapshot
    when it is not ``RUNNING``: ``hour, warehouse_size, queries, failed,
    mean_milli``.

    The stream keeps the current history table as
    :func:`run_query_history_latest` does, and its rows are summarized when
    the result is read. A newer snapshot therefore replaces what the earlier
    one contributed, a row arriving days late still moves the right hour, and
    a replay changes nothing. :func:`compact_history` keeps that read short."""
    wanted = ["execution_status", "start_time", "warehouse_size", "total_elapsed_time", "fetched_at"]
    latest = (_upsert(spark, source, output, max_files, "history_hourly_stream")
              .read_compacted(lambda rows: latest_snapshots(rows, wanted)))
    return (latest.where(F.col("execution_status") != "RUNNING")
            .groupBy(hour_of("start_time").alias("hour"), "warehouse_size")
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.count_if(_failed(F.col("execution_status"))).alias("failed"),
                 F.avg("total_elapsed_time").alias("mean_milli")))


def history_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_history_hourly_stream(spark, stream_path(folder, "query_history"),
                                     fresh_location(spark, "history_hourly_stream"))


# -------------------------------------------------- watermarked windows


def run_history_watermark_windows(spark: SparkSession, source: str, output: str,
                                  lateness: str = "1 day", max_files: int | None = None) -> DataFrame:
    """Finished queries per hour of start time with a watermark
    ``lateness`` behind the newest start time seen: ``hour, queries,
    failed, mean_milli``. A query counts once, from its first final
    snapshot; snapshots starting before the watermark in force when their
    batch starts are dropped as too late, and an hour is emitted, final,
    once the watermark passes it."""
    windows = BatchLog(spark, f"{output}/windows", WINDOW_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        windows.write(batch, batch_id)

    finished = (_history(spark, source, max_files)
                .where(F.col("execution_status") != "RUNNING")
                .withColumn("event_time", event_time("start_time"))
                .withWatermark("event_time", lateness)
                .dropDuplicates(["query_id", "event_time"]))
    counted = (finished.groupBy(F.window("event_time", "1 hour"))
               .agg(F.count(F.lit(1)).alias("queries"),
                    F.count_if(_failed(F.col("execution_status"))).alias("failed"),
                    F.avg("total_elapsed_time").alias("mean_milli"))
               .select(F.col("window.start").cast("timestamp_ntz").alias("hour"), "queries", "failed",
                       "mean_milli"))
    run_available(counted, process, f"{output}/checkpoint", "history_watermark_windows")
    return windows.read().drop("batch_id")


def history_watermark_windows(spark: SparkSession, folder: str) -> DataFrame:
    return run_history_watermark_windows(spark, stream_path(folder, "query_history"),
                                         fresh_location(spark, "history_watermark_windows"))

