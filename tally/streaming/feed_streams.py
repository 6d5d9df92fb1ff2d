"""Structured Streaming jobs over the review feed.

The feed table is read as a stream of Parquet files. Each job keeps its
results in per-batch tables (see :class:`tally.sources.batch_log.BatchLog`)
and its progress in a checkpoint folder, so a stopped job resumes where it
stopped and a replayed batch replaces its earlier attempt.

Redelivered messages (the same ``seq`` again) are dropped by Spark's
streaming de-duplication, whose state of seen ``seq`` values lives in the
state store beside the checkpoint, where a job's results count messages.
Jobs that keep "newest version per review" store each batch's newest
versions and reduce them again when read: ``max_by(seq)`` gives the same
answer whatever the batching, and an older version can never win over a
newer one.

Every job takes the feed location (a folder, file or glob of Parquet
files) and an output folder; the two-argument forms read the feed table of
a folder of tables and write under a fresh folder of the shared root.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tally.functions.feed import parse_feed
from tally.functions.text import word_tokens
from tally.operators import bayes, corpus
from tally.plans.feed_jobs import checked_messages, newest_accepted, newest_versions
from tally.session import fresh_location
from tally.sources.batch_log import BatchLog
from tally.sources.store import TableStore
from tally.sources.tables import FEED_SCHEMA, read_reviews, stream_path
from tally.streaming.runner import file_stream, run_available

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("review_id", T.LongType()), T.StructField("business_id", T.LongType()),
    T.StructField("label", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("review_id", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("payload", T.StringType()),
])
VERSION_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("business_id", T.LongType()),
    T.StructField("label", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()), T.StructField("seq", T.LongType()),
])
SCORE_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("label", T.IntegerType()), T.StructField("prediction", T.IntegerType()),
])
COUNT_CHANGES_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()), T.StructField("used_negative", T.LongType()),
    T.StructField("used_positive", T.LongType()),
])
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampNTZType()), T.StructField("messages", T.LongType()),
    T.StructField("invalid", T.LongType()), T.StructField("late", T.LongType()),
])
WINDOW_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampNTZType()), T.StructField("messages", T.LongType()),
    T.StructField("accepted", T.LongType()),
])


def _feed(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, source, FEED_SCHEMA, max_files)


def hour_of(ts: str | Column) -> Column:
    """The timestamp truncated to its hour, as a wall-clock timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    within = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.extract(F.lit("SECOND"), c))
    return c - within


def event_time(ts: str) -> Column:
    """A wall-clock timestamp as the instant watermarks and windows need.

    The stored times are UTC wall-clock values and the sessions these jobs
    run in use UTC, so the instant has the same digits."""
    return F.col(ts).cast("timestamp")


# ------------------------------------------------------------ validation


def run_review_feed_parse(spark: SparkSession, source: str, output: str,
                          max_files: int | None = None) -> DataFrame:
    """Validate each distinct message: accepted ones go to ``accepted`` as
    typed rows, the others to ``quarantine`` with their status and payload.
    Returns ``seq, review_id, status`` for every distinct message."""
    accepted = BatchLog(spark, f"{output}/accepted", ACCEPTED_SCHEMA)
    quarantine = BatchLog(spark, f"{output}/quarantine", QUARANTINE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = checked_messages(batch, keep=("payload",)).persist()
        accepted.write(checked.where(F.col("status") == "accepted"), batch_id)
        quarantine.write(checked.where(F.col("status") != "accepted"), batch_id)
        checked.unpersist()

    stream = _feed(spark, source, max_files).dropDuplicates(["seq"])
    run_available(stream, process, f"{output}/checkpoint", "review_feed_parse")
    return (accepted.read().select("seq", "review_id", F.lit("accepted").alias("status"))
            .unionByName(quarantine.read().select("seq", "review_id", "status")))


def review_feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    return run_review_feed_parse(spark, stream_path(folder, "review_feed"),
                                 fresh_location(spark, "review_feed_parse"))


# ---------------------------------------------------------------- upsert


def current_reviews(versions: BatchLog) -> DataFrame:
    """The current review table: newest stored version per review, from the
    newest snapshot plus the batches after it."""
    return versions.read_compacted(newest_versions)


def compact_reviews(spark: SparkSession, output: str) -> int | None:
    """Store the current review table of an upsert job's ``output`` as a
    snapshot, so later reads skip the batches it covers; returns the last
    batch id it covers."""
    return BatchLog(spark, f"{output}/versions", VERSION_SCHEMA).compact(newest_versions)


def run_review_feed_upsert(spark: SparkSession, source: str, output: str,
                           max_files: int | None = None) -> DataFrame:
    """Keep the current review table under ``output/versions``: each batch
    stores its newest accepted version per review, and the table is their
    newest per review. Returns that table."""
    versions = BatchLog(spark, f"{output}/versions", VERSION_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        versions.write(newest_accepted(checked_messages(batch)), batch_id)

    run_available(_feed(spark, source, max_files), process, f"{output}/checkpoint", "review_feed_upsert")
    return current_reviews(versions)


def review_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return run_review_feed_upsert(spark, stream_path(folder, "review_feed"),
                                  fresh_location(spark, "review_feed_upsert"))


# --------------------------------------------------------------- scoring


def run_review_feed_score_stream(spark: SparkSession, folder: str, source: str, output: str,
                                 max_files: int | None = None) -> DataFrame:
    """Score each batch's newest accepted version per review with the
    log-rule classifier. The model is trained on ``review_train`` of
    ``folder`` by the first run and stored under ``output/model``; later runs
    load it, so all scores come from one model. Returns one row per review:
    its newest scored version ``review_id, seq, label, prediction``."""
    store = TableStore(spark, f"{output}/model")
    if not store.has("totals"):  # stored last
        trained = bayes.fit(read_reviews(spark, folder, "review_train"))
        store.write(bayes.totals_of(store.write(trained.counts, "word_counts")), "totals")
    model = bayes.NaiveBayesModel(store.read("word_counts"), store.read("totals"))
    scores = BatchLog(spark, f"{output}/scores", SCORE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        latest = newest_accepted(checked_messages(batch))
        docs = corpus.documents(latest, keep=("seq",), labels=None, key="review_id")
        preds = bayes.predict_log(docs, model)
        scores.write(preds.select(F.col("id").alias("review_id"), "seq", "label", "prediction"), batch_id)

    run_available(_feed(spark, source, max_files), process, f"{output}/checkpoint", "review_feed_score_stream")
    newest = (scores.read().groupBy("review_id")
              .agg(F.max_by(F.struct("seq", "label", "prediction"), F.col("seq")).alias("_s")))
    return newest.select("review_id", "_s.seq", "_s.label", "_s.prediction")


def review_feed_score_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_review_feed_score_stream(spark, folder, stream_path(folder, "review_feed"),
                                        fresh_location(spark, "review_feed_score_stream"))


# ----------------------------------------------------------- word counts


def replaced_versions(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The change a batch makes to one review: its newest version counts from
    now on (1) and the one before it no longer (-1). The state is the version
    that counts."""
    before = newest = state.get if state.exists else None
    for messages in batches:
        row = messages.loc[messages["seq"].idxmax()]
        if newest is None or row["seq"] > newest[0]:
            newest = (int(row["seq"]), int(row["label"]), row["text"])
    if newest != before:
        state.update(newest)
        changes = [(*newest[1:], 1)] + ([(*before[1:], -1)] if before else [])
        yield pd.DataFrame(changes, columns=["label", "text", "change"])


def run_review_feed_word_counts(spark: SparkSession, source: str, output: str,
                                max_files: int | None = None) -> DataFrame:
    """Per-word class counts over each review's newest accepted version.

    The stream's state holds the version of each review that counts. A batch
    tokenizes only the versions it brings and those they replace, and stores the
    changes of the counts; the counts are the sums of all changes. A replayed
    batch starts from the same state and replaces its changes."""
    changes = BatchLog(spark, f"{output}/changes", COUNT_CHANGES_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        words = corpus.keep_labels(batch).select("label", "change", F.explode(word_tokens("text")).alias("word"))
        summed = [F.sum(F.when(F.col("label") == label, F.col("change")).otherwise(0)).alias(name)
                  for label, name in ((corpus.NEGATIVE, "used_negative"), (corpus.POSITIVE, "used_positive"))]
        changes.write(words.groupBy("word").agg(*summed).where("used_negative != 0 OR used_positive != 0"), batch_id)

    accepted = checked_messages(_feed(spark, source, max_files)).where(F.col("status") == "accepted")
    versions = accepted.select("review_id", "seq", "label", "text").groupBy("review_id").applyInPandasWithState(
        replaced_versions, "label int, text string, change int", "seq long, label int, text string", "update", GroupStateTimeout.NoTimeout)
    run_available(versions, process, f"{output}/checkpoint", "review_feed_word_counts", "update")
    counts = changes.read().groupBy("word").agg(*[F.sum(c).alias(c) for c in ("used_negative", "used_positive")])
    return counts.where("used_negative > 0 OR used_positive > 0")


def review_feed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return run_review_feed_word_counts(spark, stream_path(folder, "review_feed"),
                                       fresh_location(spark, "review_feed_word_counts"))


# -------------------------------------------------------- arrival counts


def run_feed_arrivals_hourly(spark: SparkSession, source: str, output: str,
                             max_files: int | None = None) -> DataFrame:
    """Distinct messages per arrival hour, with how many have no readable
    written time and how many arrived more than an hour after it. Each
    batch stores its per-hour counts; an hour spanning batches is summed."""
    counts = BatchLog(spark, f"{output}/hourly", ARRIVALS_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_feed(batch)
        late = F.col("arrived_at") > F.col("written_at") + F.expr("INTERVAL 1 HOUR")
        counts.write(parsed.groupBy(hour_of("arrived_at").alias("hour"))
                     .agg(F.count(F.lit(1)).alias("messages"),
                          F.count_if(F.col("written_at").isNull()).alias("invalid"),
                          F.count_if(late).alias("late")), batch_id)

    stream = _feed(spark, source, max_files).dropDuplicates(["seq"])
    run_available(stream, process, f"{output}/checkpoint", "feed_arrivals_hourly")
    return (counts.read().groupBy("hour")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("messages", "invalid", "late")]))


def feed_arrivals_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return run_feed_arrivals_hourly(spark, stream_path(folder, "review_feed"),
                                    fresh_location(spark, "feed_arrivals_hourly"))


# ------------------------------------------------ event-time hour windows


def run_feed_event_time_windows(spark: SparkSession, source: str, output: str,
                                lateness: str = "1 day", max_files: int | None = None) -> DataFrame:
    """Distinct messages per hour of written time, and how many of them
    were accepted, with a watermark ``lateness`` behind the newest written
    time seen: a message written before the watermark in force when its
    batch starts (Spark judges lateness against the previous batch's
    watermark when stateful operators are chained) is dropped as too late,
    and an hour's count is emitted once the watermark passes the end of the
    hour (append mode), so emitted counts are final. De-duplication and
    window state older than the watermark is discarded, which bounds the
    state."""
    windows = BatchLog(spark, f"{output}/windows", WINDOW_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        windows.write(batch, batch_id)

    messages = (checked_messages(_feed(spark, source, max_files))
                .where(F.col("written_at").isNotNull())
                .withColumn("event_time", event_time("written_at"))
                .withWatermark("event_time", lateness)
                .dropDuplicates(["seq", "event_time"]))
    counted = (messages.groupBy(F.window("event_time", "1 hour"))
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.count_if(F.col("status") == "accepted").alias("accepted"))
               .select(F.col("window.start").cast("timestamp_ntz").alias("hour"), "messages", "accepted"))
    run_available(counted, process, f"{output}/checkpoint", "feed_event_time_windows")
    return windows.read().drop("batch_id")


def feed_event_time_windows(spark: SparkSession, folder: str) -> DataFrame:
    return run_feed_event_time_windows(spark, stream_path(folder, "review_feed"),
                                       fresh_location(spark, "feed_event_time_windows"))

