"""Jobs that look after the classifier: choosing its settings, releasing a
retrained model only if it is no worse, and watching it on new reviews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import TOKENIZERS, word_tokens
from tally.operators import bayes, corpus
from tally.plans import classifier as c
from tally.plans.corpus_queries import alpha_tokens_sql, word_tokens_sql
from tally.plans.feed_jobs import FEED_FIELDS_CTE, checked_messages, latest_accepted
from tally.session import fresh_location
from tally.sources.releases import ModelReleases
from tally.sources.store import TableStore
from tally.sources.tables import load_table, read_reviews

SMOOTHINGS = (0.25, 1.0, 4.0)


def run_model_tuning(spark: SparkSession, folder: str, output: str, smoothings: Sequence[float] = SMOOTHINGS) -> DataFrame:
    """Cross-validate both tokenizers with each smoothing strength, then train
    the best setting on all kept reviews and release it under ``output/model``.

    Returns a row per setting; ``chosen`` marks the one with most correct
    predictions, of equal ones that with more smoothing, then the word tokenizer."""
    reviews = read_reviews(spark, folder, "review_train")
    results = [bayes.cross_validate(reviews, tokenizer=t, smoothings=smoothings).withColumn("tokenizer", F.lit(t)) for t in TOKENIZERS]
    settings = reduce(DataFrame.union, results).groupBy("tokenizer", "smoothing").agg(
        F.sum("total_predictions").alias("total_predictions"), F.sum("correct_predictions").alias("correct_predictions"))
    best_first = Window.orderBy(F.desc("correct_predictions"), F.desc("smoothing"), F.desc("tokenizer"))  # a few rows
    settings = TableStore(spark, output).write(settings.select(
        "tokenizer", "smoothing", "total_predictions", "correct_predictions",
        F.try_divide(100.0 * F.col("correct_predictions"), F.col("total_predictions")).alias("accuracy_percentage"),
        (F.row_number().over(best_first) == 1).alias("chosen")), "settings")
    best = settings.where("chosen").first()
    model = bayes.fit(reviews, best.tokenizer)
    model.smoothing = best.smoothing
    ModelReleases(spark, f"{output}/model").publish(model)
    return settings


def model_tuning(spark: SparkSession, folder: str) -> DataFrame:
    return run_model_tuning(spark, folder, fresh_location(spark, "model_tuning"))


def run_model_release_gate(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Train a candidate on the training reviews and the feed's newest versions,
    compare it with the model of the training reviews alone on the held-out ones,
    and release the better one under ``output``; the candidate wins a tie.

    Feed reviews that are also held-out ones never train."""
    train = read_reviews(spark, folder, "review_train").select("review_id", "label", "text")
    test = read_reviews(spark, folder, "review_test")
    feed = latest_accepted(spark, folder).join(test.select("review_id"), "review_id", "left_anti").select("review_id", "label", "text")
    models, rows = {}, []
    for name, reviews in (("current", train), ("candidate", train.unionByName(feed))):
        models[name] = bayes.fit(reviews)
        held_out = bayes.accuracy(bayes.predict_log(bayes.scored_documents(test, models[name]), models[name]))
        trained_on = corpus.keep_labels(reviews).agg(F.count(F.lit(1)).alias("training_reviews"))
        rows.append(trained_on.join(held_out).select(F.lit(name).alias("model"), "*"))  # one row each
    compared = TableStore(spark, output).write(rows[0].union(rows[1]), "compared")
    correct = {r.model: r.correct_predictions for r in compared.collect()}
    released = "candidate" if correct["candidate"] >= correct["current"] else "current"
    ModelReleases(spark, f"{output}/releases").publish(models[released])
    return compared.withColumn("released", F.col("model") == released)


def model_release_gate(spark: SparkSession, folder: str) -> DataFrame:
    return run_model_release_gate(spark, folder, fresh_location(spark, "model_release_gate"))


def model_drift_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Per week of arrival, how well the model of the training reviews does on
    the feed's labelled messages, and how many of their words it has never seen."""
    model = bayes.fit(read_reviews(spark, folder, "review_train"))
    messages = checked_messages(load_table(spark, folder, "review_feed").dropDuplicates(["seq"]))
    week = F.date_trunc("week", F.col("arrived_at").cast("timestamp")).cast("date")
    docs = corpus.documents(messages.where("status = 'accepted'").withColumn("week", week), keep=("week",), key="seq")
    scored = bayes.predict_log(docs.withColumn("tokens_held", F.size("tokens")), model, count_known=True)
    unknown = F.sum(F.col("tokens_held") - F.col("known_tokens"))
    right = F.count_if(F.col("prediction") == F.col("label"))
    return scored.groupBy("week").agg(
        F.count(F.lit(1)).alias("reviews"), right.alias("correct_predictions"),
        (100.0 * right / F.count(F.lit(1))).alias("accuracy_percentage"), F.sum("tokens_held").alias("tokens"),
        unknown.alias("unknown_tokens"), F.try_divide(unknown, F.sum("tokens_held")).alias("unknown_share"))


def business_complaints(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words that speak most strongly against each business: how many
    of its reviews hold a word, times how much more likely the word is in
    negative reviews. All reviews of both tables count, each once.

    Words are counted per business before anything is ranked, and a task passes on
    its best ``k`` words of a business only, so a large business is no hot spot."""
    model = bayes.fit(read_reviews(spark, folder, "review_train"))
    reviews = reduce(DataFrame.union, [read_reviews(spark, folder, name).select("review_id", "business_id", "text").dropDuplicates(["review_id"])
                                       for name in ("review_train", "review_test")])
    held = reviews.select("business_id", F.explode(F.array_distinct(word_tokens("text"))).alias("word"))
    counted = held.groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("reviews")).join(model.likelihoods(), "word")
    score = F.round(F.col("reviews") * (F.log("prob_negative") - F.log("prob_positive")), 6)
    rank = F.row_number().over(Window.partitionBy("business_id").orderBy(F.desc("score"), "word"))
    return (counted.select("business_id", "word", "reviews", score.alias("score")).where("score > 0")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("business_id", "rank", "word", "reviews", "score"))


# ------------------------------------------------------------------ DuckDB
# Statements of the jobs' answers over the same tables.


def _tuning_sql() -> str:
    def setting(tokenizer: str, by: float) -> str:
        folds = c.KFOLD_ACCURACY_SQL.replace("n0 + 1 ", f"n0 + {by} ").replace("n4 + 1 ", f"n4 + {by} ").replace("+ vocab)", f"+ {by} * vocab)")
        if tokenizer == "alpha":
            folds = folds.replace(word_tokens_sql(), alpha_tokens_sql())
        return (f"SELECT '{tokenizer}' AS tokenizer, {by}::DOUBLE AS smoothing, sum(total_predictions)::BIGINT AS total_predictions, "
                f"sum(correct_predictions)::BIGINT AS correct_predictions FROM ({folds})")
    settings = " UNION ALL ".join(setting(t, by) for t in TOKENIZERS for by in SMOOTHINGS)
    return (f"SELECT *, 100.0 * correct_predictions / total_predictions AS accuracy_percentage, row_number() OVER (ORDER BY "
            f"correct_predictions DESC, smoothing DESC, tokenizer DESC) = 1 AS chosen FROM ({settings})")


def _gate_sql() -> str:
    def model(name: str, table: str) -> str:
        return (f"SELECT * FROM (WITH {c.MODEL_CTE.replace('FROM review_train', f'FROM {table}')}, {c.TEST_CTE} SELECT '{name}' AS model, "
                "(SELECT count(*) FROM d) AS training_reviews, count(*) AS total_predictions, count(*) FILTER (WHERE label = "
                "CASE WHEN score_negative > score_positive THEN 0 ELSE 4 END) AS correct_predictions FROM lg)")
    return (f"WITH {FEED_FIELDS_CTE}, more AS (SELECT review_id, business_id, label, text FROM review_train UNION ALL "
            "SELECT review_id, business_id, label, text FROM latest WHERE review_id NOT IN (SELECT review_id FROM review_test)), "
            f"both_models AS ({model('current', 'review_train')} UNION ALL {model('candidate', 'more')}) "
            "SELECT *, 100.0 * correct_predictions / total_predictions AS accuracy_percentage, model = (SELECT model FROM both_models "
            "ORDER BY correct_predictions DESC, model LIMIT 1) AS released FROM both_models")


def _drift_sql() -> str:
    scored = c.TEST_CTE.replace("FROM review_test", "FROM messages")
    return (f"WITH {FEED_FIELDS_CTE}, messages AS (SELECT DISTINCT ON (seq) seq AS review_id, business_id, label, text, arrived_at FROM checked "
            f"WHERE status = 'accepted'), {c.MODEL_CTE}, {scored}, per AS (SELECT lg.label, score_negative, score_positive, len(tokens) AS n, "
            "coalesce(known_tokens, 0) AS known, arrived_at FROM lg JOIN td USING (doc) LEFT JOIN dl USING (doc) JOIN messages ON messages.review_id = lg.id) "
            "SELECT CAST(date_trunc('week', arrived_at) AS DATE) AS week, count(*) AS reviews, count(*) FILTER (WHERE label = CASE WHEN "
            "score_negative > score_positive THEN 0 ELSE 4 END) AS correct_predictions, 100.0 * count(*) FILTER (WHERE label = CASE WHEN "
            "score_negative > score_positive THEN 0 ELSE 4 END) / count(*) AS accuracy_percentage, sum(n)::BIGINT AS tokens, "
            "sum(n - known)::BIGINT AS unknown_tokens, sum(n - known) / nullif(sum(n), 0) AS unknown_share FROM per GROUP BY 1")


MODEL_TUNING_SQL = _tuning_sql()
MODEL_RELEASE_GATE_SQL = _gate_sql()
MODEL_DRIFT_WEEKLY_SQL = _drift_sql()
BUSINESS_COMPLAINTS_SQL = (
    f"WITH {c.MODEL_CTE}, r AS (SELECT DISTINCT ON (review_id) business_id, text FROM review_train UNION ALL "
    "(SELECT DISTINCT ON (review_id) business_id, text FROM review_test)), "
    f"w AS (SELECT business_id, unnest(list_distinct({word_tokens_sql()})) AS word FROM r), "
    "n AS (SELECT business_id, word, count(*) AS reviews FROM w GROUP BY ALL), "
    "s AS (SELECT business_id, word, reviews, round(reviews * (ln(p0) - ln(p4)), 6) AS score FROM n JOIN m USING (word)) "
    "SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, reviews, score "
    "FROM s WHERE score > 0 QUALIFY rank <= 10")
