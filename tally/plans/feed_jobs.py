"""Batch jobs over the review feed: typed message fields, validation,
each review's newest accepted version, and a model retrained on the
training reviews plus those versions.

The streaming jobs in ``tally.streaming.feed_streams`` keep the same
results current as messages arrive; the statements at the end of this
module state those results over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.feed import feed_status, parse_feed
from tally.operators import bayes, corpus
from tally.plans.corpus_queries import word_tokens_sql
from tally.session import fresh_location
from tally.sources.store import TableStore
from tally.sources.tables import load_table, read_reviews

VERSION_FIELDS = ("business_id", "label", "text", "written_at")


def variant_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every feed message, repeats kept."""
    return (parse_feed(load_table(spark, folder, "review_feed"))
            .select("seq", "valid", "review_id", "business_id", "label", "text", "written_at"))


def checked_messages(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed messages with their validation ``status``, plus the feed
    columns named in ``keep``; the review the message is about is the
    feed's ``review_id`` column."""
    parsed = parse_feed(feed, keep)
    return parsed.select("seq", "arrived_at", F.col("review_column").alias("review_id"), *keep,
                         "business_id", "label", "text", "written_at", feed_status().alias("status"))


def newest_versions(accepted: DataFrame) -> DataFrame:
    """One row per review: the accepted message with the greatest ``seq``
    (``review_id, business_id, label, text, written_at, seq``).

    ``max_by`` is a hash aggregation with a map-side partial step, so a
    review with very many versions is reduced in every task that holds
    some of them and never gathered into one task. Redelivered copies share
    their ``seq`` and are identical, so either copy may win."""
    latest = (accepted.groupBy("review_id")
              .agg(F.max_by(F.struct("seq", *VERSION_FIELDS), F.col("seq")).alias("_v")))
    return latest.select("review_id", *[F.col(f"_v.{c}").alias(c) for c in VERSION_FIELDS],
                         F.col("_v.seq").alias("seq"))


def newest_accepted(checked: DataFrame) -> DataFrame:
    """Newest accepted version per review of checked messages (columns as
    :func:`newest_versions`); reviews without an accepted message drop.

    The accepted test is the ordering of ``max_by`` (null for other
    messages, which ``max_by`` skips) rather than a filter: a filter would
    be pushed below the parsing projection and parse every payload a second
    time."""
    order = F.when(F.col("status") == "accepted", F.col("seq"))
    latest = (checked.groupBy("review_id")
              .agg(F.max_by(F.struct("seq", *VERSION_FIELDS), order).alias("_v"), F.max(order).alias("_s")))
    return (latest.where(F.col("_s").isNotNull())
            .select("review_id", *[F.col(f"_v.{c}").alias(c) for c in VERSION_FIELDS],
                    F.col("_v.seq").alias("seq")))


def latest_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Newest accepted version of every review in the feed table."""
    return newest_accepted(checked_messages(load_table(spark, folder, "review_feed")))


def run_model_refresh(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Word likelihoods over kept training rows plus the newest accepted
    feed version of each review labelled 0 or 4 (one document each);
    stored under ``output`` as ``model``, replacing the earlier one."""
    train = read_reviews(spark, folder, "review_train").select("review_id", "label", "text")
    feed = latest_accepted(spark, folder).select("review_id", "label", "text")
    docs = corpus.documents(train.unionByName(feed), keep=())
    model = bayes.model_from_counts(bayes.store_counts(corpus.class_frequencies(docs)))
    return TableStore(spark, output).write(model.likelihoods(), "model")


def model_refresh_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    return run_model_refresh(spark, folder, fresh_location(spark, "model_refresh_from_feed"))


# ------------------------------------------------------------------ DuckDB
# Statements of the feed jobs' answers over the whole feed table.

_INT_FIELD = ("CASE WHEN json_type(j->'{f}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'{f}' AS BIGINT) "
              "WHEN json_type(j->'{f}') = 'DOUBLE' AND TRY_CAST(j->>'{f}' AS DOUBLE) = "
              "floor(TRY_CAST(j->>'{f}' AS DOUBLE)) THEN TRY_CAST(TRY_CAST(j->>'{f}' AS DOUBLE) AS BIGINT) END")
FEED_FIELDS_CTE = (
    "raw AS (SELECT seq, arrived_at, review_id AS rc, CASE WHEN json_valid(payload) AND "
    "json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM review_feed), "
    "fields AS (SELECT seq, arrived_at, rc, j IS NOT NULL AS valid, "
    + _INT_FIELD.replace("{f}", "review_id") + " AS review_id, "
    + _INT_FIELD.replace("{f}", "business_id") + " AS business_id, "
    "TRY_CAST(CASE WHEN json_type(j->'label') = 'VARCHAR' THEN CASE WHEN regexp_full_match(j->>'label', "
    "'[+-]?[0-9]+') THEN TRY_CAST(j->>'label' AS BIGINT) END ELSE "
    + _INT_FIELD.replace("{f}", "label") + " END AS INTEGER) AS label, "
    "CASE WHEN json_type(j->'text') = 'VARCHAR' THEN j->>'text' END AS text, "
    "CASE WHEN json_type(j->'written_at') = 'VARCHAR' THEN TRY_CAST(rtrim(j->>'written_at', 'Z') AS TIMESTAMP) "
    "END AS written_at FROM raw), "
    "checked AS (SELECT *, CASE WHEN NOT valid THEN 'invalid_json' WHEN label IS NULL OR label NOT BETWEEN 0 "
    "AND 4 THEN 'bad_label' WHEN text IS NULL THEN 'no_text' ELSE 'accepted' END AS status FROM fields), "
    "latest AS (SELECT rc AS review_id, arg_max(business_id, seq) AS business_id, arg_max(label, seq) AS label, "
    "arg_max(text, seq) AS text, arg_max(written_at, seq) AS written_at, max(seq) AS seq FROM checked "
    "WHERE status = 'accepted' GROUP BY rc)")

VARIANT_EXTRACT_SQL = (f"WITH {FEED_FIELDS_CTE} SELECT seq, valid, review_id, business_id, label, text, "
                       "written_at FROM fields")
REVIEW_FEED_PARSE_SQL = f"WITH {FEED_FIELDS_CTE} SELECT DISTINCT seq, rc AS review_id, status FROM checked"
REVIEW_FEED_UPSERT_SQL = (f"WITH {FEED_FIELDS_CTE} SELECT review_id, business_id, label, text, written_at, seq "
                          "FROM latest")
_FEED_TOKENS = (f"ft AS (SELECT label, unnest({word_tokens_sql()}) AS word FROM latest WHERE label IN (0, 4))")
REVIEW_FEED_WORD_COUNTS_SQL = (
    f"WITH {FEED_FIELDS_CTE}, {_FEED_TOKENS} SELECT word, "
    "CAST(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS used_negative, "
    "CAST(sum(CASE WHEN label = 4 THEN 1 ELSE 0 END) AS BIGINT) AS used_positive FROM ft GROUP BY word")
MODEL_REFRESH_FROM_FEED_SQL = (
    f"WITH {FEED_FIELDS_CTE}, "
    f"t AS (SELECT label, unnest({word_tokens_sql()}) AS word FROM (SELECT label, text FROM review_train "
    "WHERE label IN (0, 4) UNION ALL SELECT label, text FROM latest WHERE label IN (0, 4))), "
    "f AS (SELECT word, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n0, "
    "sum(CASE WHEN label = 4 THEN 1 ELSE 0 END) AS n4 FROM t GROUP BY word), "
    "tot AS (SELECT sum(n0) AS tot0, sum(n4) AS tot4, count(*) AS vocab FROM f) "
    "SELECT word, CAST(n0 + 1 AS DOUBLE) / (tot0 + vocab) AS prob_negative, "
    "CAST(n4 + 1 AS DOUBLE) / (tot4 + vocab) AS prob_positive FROM f, tot")
FEED_ARRIVALS_HOURLY_SQL = (
    f"WITH {FEED_FIELDS_CTE}, m AS (SELECT DISTINCT seq, arrived_at, written_at FROM fields) "
    "SELECT date_trunc('hour', arrived_at) AS hour, count(*) AS messages, "
    "count(*) FILTER (WHERE written_at IS NULL) AS invalid, "
    "count(*) FILTER (WHERE arrived_at - written_at > INTERVAL 1 HOUR) AS late FROM m GROUP BY 1")


def _score_sql() -> str:
    from tally.plans import classifier as c
    scored = c.TEST_CTE.replace("FROM review_test WHERE label IN (0, 4)",
                                "FROM latest_feed WHERE label IN (0, 1, 2, 3, 4)")
    return (f"WITH {FEED_FIELDS_CTE}, latest_feed AS (SELECT review_id, business_id, label, text, seq "
            f"FROM latest), {c.MODEL_CTE}, {scored}, "
            "sq AS (SELECT review_id AS id, seq FROM latest) "
            "SELECT lg.id AS review_id, sq.seq, lg.label, CASE WHEN score_negative > score_positive THEN 0 "
            "ELSE 4 END AS prediction FROM lg JOIN sq USING (id)")


REVIEW_FEED_SCORE_SQL = _score_sql()
