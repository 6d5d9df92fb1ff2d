"""End-to-end classifier jobs, each taking an input folder (which picks the
data set) and an output location for the tables it stores.

- SQL style: every step is stored as a table and the next step reads it
  back, as a warehouse pipeline of ``CREATE TABLE ... AS`` statements would.
  Storing a step also ends its lineage, so a lost executor never sends the
  job back to tokenizing.
- Table-function style: one SQL statement over a Python table function trains
  with the alpha tokenizer, the model is stored and exported as a ``;`` file,
  and a second statement scores with that file. Reviews may be typed rows or
  variant objects.
- Default: word counts and one totals row are stored as the model, and
  every kept held-out review is scored with log scores.
- Logistic regression: a second kind of classifier, trained and stored with
  Spark's machine-learning pipelines.

Without an explicit output location a job writes under a fresh folder of
the session's shared root.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import bayes, corpus
from tally.operators.logistic import fit_logistic, predict_logistic
from tally.plans import classifier as _c
from tally.plans.corpus_queries import alpha_tokens_sql, word_tokens_sql
from tally.operators.udtf import SCORE_STATEMENT, TRAIN_STATEMENT, register_functions
from tally.session import fresh_location, spread_input
from tally.sources.model_csv import read_model_csv, write_model_csv
from tally.sources.store import TableStore
from tally.sources.tables import read_reviews
from tally.sources.variant import to_variant_rows

def _view(df: DataFrame, prefix: str) -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(name)
    return name


# ------------------------------------------------------------- SQL style


def run_sql_sentiment_train(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Train with the word tokenizer, storing each step: the kept corpus,
    per-document word counts, per-word class frequencies and the word
    likelihoods (returned)."""
    store = TableStore(spark, output)
    reviews = read_reviews(spark, folder, "review_train")
    clean = store.write(corpus.prepare_corpus(reviews), "clean_train")
    bag = store.write(corpus.bag_of_words(corpus.with_doc_key(clean)), "bag_of_words")
    freq = store.write(
        bag.groupBy("word").agg(
            F.sum(F.when(F.col("label") == corpus.NEGATIVE, F.col("count")).otherwise(0)).cast("long")
            .alias("used_negative"),
            F.sum(F.when(F.col("label") == corpus.POSITIVE, F.col("count")).otherwise(0)).cast("long")
            .alias("used_positive")),
        "frequency")
    return store.write(bayes.model_from_counts(freq).likelihoods(), "likelihoods")


def sql_sentiment_train(spark: SparkSession, folder: str) -> DataFrame:
    return run_sql_sentiment_train(spark, folder, fresh_location(spark, "sql_sentiment_train"))


def run_sql_sentiment_predict(spark: SparkSession, folder: str, output: str,
                              trained: str | None = None) -> DataFrame:
    """Store the held-out token table, token likelihoods, document
    likelihoods and product-rule predictions (returned: ``id, label,
    prediction``). The model is the one stored by
    :func:`run_sql_sentiment_train` at ``trained``; without it, training
    runs first into ``output/train``."""
    if trained is None:
        trained = f"{output}/train"
        run_sql_sentiment_train(spark, folder, trained)
    model = bayes.model_from_counts(TableStore(spark, trained).read("frequency"))
    store = TableStore(spark, output)
    docs = corpus.documents(read_reviews(spark, folder, "review_test"), keep=())
    tokens = store.write(corpus.token_stream(docs), "test_tokens")
    token_probs = store.write(bayes.attach_likelihoods(tokens, model), "token_likelihoods")
    doc_lik = store.write(bayes.doc_likelihoods_from_tokens(token_probs), "doc_likelihoods")
    preds = store.write(bayes.linear_rule(doc_lik, model), "predictions_with_key")
    return store.write(preds.select("id", "label", "prediction"), "predictions")


def sql_sentiment_predict(spark: SparkSession, folder: str) -> DataFrame:
    return run_sql_sentiment_predict(spark, folder, fresh_location(spark, "sql_sentiment_predict"))


def run_sql_sentiment_accuracy(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Predict as :func:`run_sql_sentiment_predict` and store the one-row
    accuracy table (returned)."""
    preds = run_sql_sentiment_predict(spark, folder, output)
    return TableStore(spark, output).write(bayes.accuracy(preds), "accuracy")


def sql_sentiment_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return run_sql_sentiment_accuracy(spark, folder, fresh_location(spark, "sql_sentiment_accuracy"))


# -------------------------------------------------- table-function style


def train_with_table_function(spark: SparkSession, reviews: DataFrame) -> DataFrame:
    """The complete six-column alpha-rule model of reviews, typed rows or
    variant objects, from one SQL statement over a table function."""
    register_functions(spark)
    return spark.sql(TRAIN_STATEMENT, {"reviews": _view(spread_input(reviews), "train_rows")})


def run_udtf_sentiment_train(spark: SparkSession, folder: str, output: str) -> tuple[DataFrame, str]:
    """Train through the table function, store the model table and export it
    as a headerless ``;`` file. Returns the stored model and the file's
    path."""
    store = TableStore(spark, output)
    model = store.write(train_with_table_function(spark, read_reviews(spark, folder, "review_train").select("label", "text")), "model")
    path = f"{output}/model-{uuid.uuid4().hex[:10]}.csv"
    write_model_csv(model, path)
    return model, path


def udtf_sentiment_train(spark: SparkSession, folder: str) -> DataFrame:
    return run_udtf_sentiment_train(spark, folder, fresh_location(spark, "udtf_sentiment_train"))[0]


def predict_with_table_function(spark: SparkSession, reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Score the kept rows of ``reviews``, typed rows or variant objects, with a
    stored six-column model: ``text`` (lowercased), ``label``,
    ``predicted_label``, from one SQL statement over a table function."""
    register_functions(spark)
    return spark.sql(SCORE_STATEMENT, {"reviews": _view(spread_input(reviews), "score_rows"), "model": _view(model, "model")})


def run_udtf_sentiment_predict(spark: SparkSession, folder: str, output: str,
                               model_path: str | None = None) -> DataFrame:
    """Score every kept held-out review from the exported model file at
    ``model_path`` and store the predictions; without a file, train and
    export first (under ``output/train``)."""
    path = model_path or run_udtf_sentiment_train(spark, folder, f"{output}/train")[1]
    reviews = read_reviews(spark, folder, "review_test").select("label", "text")
    preds = predict_with_table_function(spark, reviews, read_model_csv(spark, path))
    return TableStore(spark, output).write(preds, "predictions")


def udtf_sentiment_predict(spark: SparkSession, folder: str) -> DataFrame:
    return run_udtf_sentiment_predict(spark, folder, fresh_location(spark, "udtf_sentiment_predict"))


def run_udtf_sentiment_accuracy(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Accuracy of the table-function predictions, stored as one row."""
    preds = run_udtf_sentiment_predict(spark, folder, output)
    acc = bayes.accuracy(preds, prediction="predicted_label")
    return TableStore(spark, output).write(acc, "accuracy")


def udtf_sentiment_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return run_udtf_sentiment_accuracy(spark, folder, fresh_location(spark, "udtf_sentiment_accuracy"))


def run_variant_sentiment(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Train and score from SQL over tables of one variant object a row.

    Both review tables are stored as such objects first. One statement trains
    the model, a second one scores the held-out reviews; the model, the
    predictions (returned) and the accuracy are stored."""
    store = TableStore(spark, output)
    values = {name: store.write(to_variant_rows(read_reviews(spark, folder, name)), f"{name}_values")
              for name in ("review_train", "review_test")}
    model = store.write(train_with_table_function(spark, values["review_train"]), "model")
    preds = store.write(predict_with_table_function(spark, values["review_test"], model), "predictions")
    store.write(bayes.accuracy(preds, prediction="predicted_label"), "accuracy")
    return preds


def variant_sentiment_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_variant_sentiment(spark, folder, fresh_location(spark, "variant_sentiment_run"))


# ---------------------------------------------------------------- default


def run_sentiment_log(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Store word counts and one totals row as the model, score every kept
    held-out review with log scores, store the predictions and the accuracy
    row; returns the predictions ``id, label, prediction``."""
    store = TableStore(spark, output)
    trained = bayes.fit(read_reviews(spark, folder, "review_train"))
    counts = store.write(trained.counts, "word_counts")
    totals = store.write(bayes.totals_of(counts), "totals")
    model = bayes.NaiveBayesModel(counts, totals)
    docs = bayes.scored_documents(read_reviews(spark, folder, "review_test"), model)
    preds = store.write(bayes.predict_log(docs, model).select("id", "label", "prediction"), "predictions")
    store.write(bayes.accuracy(preds), "accuracy")
    return preds


def sentiment_log_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_sentiment_log(spark, folder, fresh_location(spark, "sentiment_log_run"))


def run_logistic_sentiment(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Train a logistic regression on the kept training reviews, store it under
    ``output/model``, score each kept held-out review once, and store the
    predictions (returned: ``id, label, prediction, confidence``) and the
    accuracy row."""
    store = TableStore(spark, output)
    # the solver reads the reviews many times: tokenize them once
    train = store.write(corpus.documents(read_reviews(spark, folder, "review_train"), keep=()).select("label", "tokens"), "training_tokens")
    fit_logistic(train).write().overwrite().save(store.path("model"))
    test = corpus.keep_labels(read_reviews(spark, folder, "review_test")).dropDuplicates(["review_id"])
    docs = corpus.documents(test, keep=(), key="review_id").select("id", "label", "tokens")
    scored = predict_logistic(docs, PipelineModel.load(store.path("model")))
    preds = store.write(scored.select("id", "label", "prediction", "confidence"), "predictions")
    store.write(bayes.accuracy(preds), "accuracy")
    return preds


def logistic_sentiment_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_logistic_sentiment(spark, folder, fresh_location(spark, "logistic_sentiment_run"))


# ------------------------------------------------------------------ DuckDB
# DuckDB statements for the whole jobs' results over the same tables.


SQL_SENTIMENT_TRAIN_SQL = _c.NB_LIKELIHOODS_SQL
SQL_SENTIMENT_PREDICT_SQL = _c.NB_PREDICT_LINEAR_SQL
SQL_SENTIMENT_ACCURACY_SQL = (
    f"WITH {_c.MODEL_CTE}, {_c.TEST_CTE}, p AS (SELECT label, CASE WHEN q0 * exp(log_negative) > "
    "q4 * exp(log_positive) THEN 0 ELSE 4 END AS prediction FROM dl, pr) SELECT count(*) AS total_predictions, "
    "count(*) FILTER (WHERE prediction = label) AS correct_predictions, "
    "100.0 * count(*) FILTER (WHERE prediction = label) / nullif(count(*), 0) AS accuracy_percentage FROM p")
SENTIMENT_LOG_RUN_SQL = (f"WITH {_c.MODEL_CTE}, {_c.TEST_CTE} SELECT id, label, CASE WHEN score_negative > "
                         "score_positive THEN 0 ELSE 4 END AS prediction FROM lg")
_ALPHA_MODEL_CTE = _c.MODEL_CTE.replace(word_tokens_sql(), alpha_tokens_sql())
_ALPHA_TEST_CTE = _c.TEST_CTE.replace(word_tokens_sql(), alpha_tokens_sql())
UDTF_SENTIMENT_TRAIN_SQL = (
    f"WITH {_ALPHA_MODEL_CTE} SELECT word, greatest(p0, 1e-322) AS prob_negative, greatest(p4, 1e-322) "
    "AS prob_positive, CAST(tot0 AS BIGINT) AS negative_count, CAST(tot4 AS BIGINT) AS positive_count, "
    "CAST(tot0 + tot4 AS BIGINT) AS total_count FROM m, tot")
_UDTF_SWAPPED = (
    f"WITH {_ALPHA_MODEL_CTE}, {_ALPHA_TEST_CTE}, "
    "pl AS (SELECT doc, list(p0 ORDER BY pos) AS l0, list(p4 ORDER BY pos) AS l4 FROM tk GROUP BY doc), "
    "sw AS (SELECT td.doc, td.label, lower(td.text) AS text, list_reduce(list_prepend(1.0::DOUBLE, coalesce(l0, [])), lambda a, b: a * b) AS L0, "
    "list_reduce(list_prepend(1.0::DOUBLE, coalesce(l4, [])), lambda a, b: a * b) AS L4 "
    "FROM td LEFT JOIN pl USING (doc)), "
    "ps AS (SELECT text, label, CASE WHEN q0 * L4 < q4 * L0 THEN 0 ELSE 4 END AS predicted_label FROM sw, pr)")
UDTF_SENTIMENT_PREDICT_SQL = _UDTF_SWAPPED + " SELECT text, label, predicted_label FROM ps"
UDTF_SENTIMENT_ACCURACY_SQL = (_UDTF_SWAPPED + " SELECT count(*) AS total_predictions, count(*) FILTER "
                               "(WHERE predicted_label = label) AS correct_predictions, 100.0 * count(*) FILTER "
                               "(WHERE predicted_label = label) / nullif(count(*), 0) AS accuracy_percentage FROM ps")
