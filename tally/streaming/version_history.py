"""The feed's reviews with their history: every accepted version and the period
in which it was current.

A batch adds its versions to one table and, to a second one, the ends of all
periods that it sets: those of its own versions and of the stored ones that they
follow. The newest end of a version counts. Versions may arrive in any order: one
that belongs between two stored ones ends the first and is ended by the second.
Both tables are kept per batch (see :class:`tally.sources.batch_log.BatchLog`), so
a batch that is run again replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators.ranking import next_in_group
from tally.plans.feed_jobs import FEED_FIELDS_CTE, checked_messages
from tally.session import fresh_location
from tally.sources.batch_log import BatchLog
from tally.sources.tables import FEED_SCHEMA, stream_path
from tally.streaming.runner import file_stream, run_available

VERSION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("review_id", T.LongType()),
    T.StructField("business_id", T.LongType()), T.StructField("label", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("valid_from", T.TimestampNTZType()),
])
PERIOD_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("valid_to", T.TimestampNTZType())])


def _apply(batch: DataFrame, batch_id: int, versions: BatchLog, periods: BatchLog) -> None:
    """Store a batch's versions and all ends of periods that they set."""
    accepted = checked_messages(batch).where(F.col("status") == "accepted")
    versions.write(accepted.select("seq", "review_id", "business_id", "label", "text", F.col("arrived_at").alias("valid_from")), batch_id)
    stored = versions.read(before=batch_id + 1).select("seq", "review_id", "valid_from", "batch_id")
    touched = stored.where(F.col("batch_id") == batch_id).select("review_id").distinct()
    chains = next_in_group(stored.join(touched, "review_id", "left_semi").withColumn("version", F.struct("valid_from", "batch_id")),
                           ["review_id"], "seq", "version", "follower")
    changed = (F.col("batch_id") == batch_id) | (F.col("follower.batch_id") == batch_id)
    periods.write(chains.where(changed).select("seq", F.col("follower.valid_from").alias("valid_to")), batch_id)


def run_review_version_history(spark: SparkSession, source: str, output: str, max_files: int | None = None) -> DataFrame:
    """Bring the history under ``output`` up to date with the feed and return
    it: ``seq, review_id, business_id, label, text, valid_from, valid_to``."""
    versions = BatchLog(spark, f"{output}/versions", VERSION_SCHEMA)
    periods = BatchLog(spark, f"{output}/periods", PERIOD_SCHEMA)
    stream = file_stream(spark, source, FEED_SCHEMA, max_files).dropDuplicates(["seq"])
    run_available(stream, lambda batch, batch_id: _apply(batch, batch_id, versions, periods),
                  f"{output}/checkpoint", "review_version_history")
    ends = periods.read().groupBy("seq").agg(F.max(F.struct("batch_id", "valid_to")).alias("end"))
    return versions.read().join(ends, "seq").select(*VERSION_SCHEMA.fieldNames(), F.col("end.valid_to").alias("valid_to"))


def reviews_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were current at a moment."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def review_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return run_review_version_history(spark, stream_path(folder, "review_feed"), fresh_location(spark, "review_version_history"))


#: DuckDB statement of the whole history over the feed table.
REVIEW_VERSION_HISTORY_SQL = (
    f"WITH {FEED_FIELDS_CTE}, v AS (SELECT DISTINCT ON (seq) * FROM checked WHERE status = 'accepted') "
    "SELECT seq, rc AS review_id, business_id, label, text, arrived_at AS valid_from, "
    "lead(arrived_at) OVER (PARTITION BY rc ORDER BY seq) AS valid_to FROM v")
