"""Classifier jobs: train on ``review_train`` (kept rows, label 0 or 4),
score the kept rows of ``review_test``, and report on the model and the
predictions.

Every job here reads a folder of tables and returns a DataFrame; jobs that
store files take an output location as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import bayes
from tally.plans.corpus_queries import word_tokens_sql
from tally.session import fresh_location
from tally.sources.model_csv import read_model_csv, write_model_csv
from tally.sources.tables import read_reviews


def _train(spark: SparkSession, folder: str, tokenizer: str = "word") -> bayes.NaiveBayesModel:
    return bayes.fit(read_reviews(spark, folder, "review_train"), tokenizer)


def _test_docs(spark: SparkSession, folder: str, model: bayes.NaiveBayesModel) -> DataFrame:
    return bayes.scored_documents(read_reviews(spark, folder, "review_test"), model)


def nb_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Laplace-smoothed word likelihoods per class."""
    return _train(spark, folder).likelihoods()


def nb_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Class priors as shares of training tokens."""
    return _train(spark, folder).priors()


def nb_model(spark: SparkSession, folder: str, tokenizer: str = "word") -> DataFrame:
    """The six-column model table."""
    return _train(spark, folder, tokenizer).table()


def nb_token_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Both class likelihoods, clamped below at 1e-322, on every known token
    occurrence of the held-out reviews."""
    model = _train(spark, folder)
    return (bayes.token_likelihoods(_test_docs(spark, folder, model), model)
            .select("id", "label", "word", "prob_negative", "prob_positive"))


def nb_doc_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Per held-out document with a known token: log sums and products."""
    model = _train(spark, folder)
    return (bayes.doc_likelihoods(_test_docs(spark, folder, model), model)
            .select("id", "label", "log_negative", "log_positive", "negative_prob", "positive_prob"))


def nb_predict_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions under the product rule."""
    model = _train(spark, folder)
    return (bayes.predict_linear(_test_docs(spark, folder, model), model)
            .select("id", "label", "prediction"))


def nb_predict_swapped(spark: SparkSession, folder: str, tokenizer: str = "word") -> DataFrame:
    """Held-out predictions under the table-function rule."""
    model = _train(spark, folder, tokenizer)
    return (bayes.predict_swapped(_test_docs(spark, folder, model), model)
            .select("id", "label", "prediction"))


def nb_predict_log(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions under the log rule, with both scores."""
    model = _train(spark, folder)
    return (bayes.predict_log(_test_docs(spark, folder, model), model)
            .select("id", "label", "prediction", "score_negative", "score_positive"))


def nb_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the log rule on the held-out reviews."""
    return bayes.accuracy(nb_predict_log(spark, folder))


def rule_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows where the three rules disagree (or the product rule
    gives no answer)."""
    model = _train(spark, folder)
    rules = bayes.score_all_rules(_test_docs(spark, folder, model), model)
    agree = (F.col("linear") == F.col("swapped")) & (F.col("swapped") == F.col("log_rule"))
    return (rules.where(F.col("linear").isNull() | ~agree)
            .select("id", "label", "linear", "swapped", "log_rule"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows per true label and log-rule prediction."""
    return (nb_predict_log(spark, folder).groupBy("label", "prediction")
            .agg(F.count(F.lit(1)).alias("reviews")))


def top_class_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Top ``k`` words per class by log likelihood ratio."""
    return bayes.top_words(_train(spark, folder), k)


def underflow_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows whose two likelihood products both underflow to 0."""
    model = _train(spark, folder)
    d = bayes.doc_likelihoods(_test_docs(spark, folder, model), model)
    return (d.where((F.col("negative_prob") == 0.0) & (F.col("positive_prob") == 0.0))
            .select("id", "label", "known_tokens", "log_negative", "log_positive"))


def kfold_accuracy(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated log-rule accuracy on the training reviews."""
    return bayes.kfold_accuracy(read_reviews(spark, folder, "review_train"), folds)


def business_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of held-out reviews predicted positive, per business. The hot
    business is absorbed by the map-side partial aggregation."""
    model = _train(spark, folder)
    preds = bayes.predict_log(_test_docs(spark, folder, model), model)
    return (preds.groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(F.col("prediction") == bayes.POSITIVE).alias("predicted_positive"))
            .select("business_id", "reviews", "predicted_positive",
                    (F.col("predicted_positive") / F.col("reviews")).alias("positive_share")))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per class precision, recall and F1 of the log rule on held-out rows."""
    return bayes.class_metrics(nb_predict_log(spark, folder))


def rule_accuracy_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows per token-count bucket (powers of two): how many the
    product rule scores and gets right, and how many the log rule gets
    right. Long documents are where the product rule underflows."""
    model = _train(spark, folder)
    rules = bayes.score_all_rules(_test_docs(spark, folder, model), model)
    return (rules.groupBy(bayes.length_bucket(F.col("n_tokens")).alias("length_bucket"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count("linear").alias("linear_scored"),
                 F.count_if(F.col("linear") == F.col("label")).alias("linear_correct"),
                 F.count_if(F.col("log_rule") == F.col("label")).alias("log_correct")))


def run_model_csv_roundtrip(spark: SparkSession, folder: str, path: str,
                            single_file: bool = False) -> DataFrame:
    """Export the alpha-rule model (clamped at 1e-322) to ``path`` as
    headerless ``;`` text and read it back with the declared types."""
    model = _train(spark, folder, "alpha").table(floor=bayes.PROBABILITY_FLOOR)
    write_model_csv(model, path, single_file)
    return read_model_csv(spark, path)


def model_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return run_model_csv_roundtrip(spark, folder, fresh_location(spark, "model_csv_roundtrip") + "/model_csv")


def checked_model_csv(model: DataFrame, path: str) -> DataFrame:
    """The rows of the model file at ``path``; fails unless it is one data file
    that holds exactly the rows of ``model``."""
    spark = model.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    data = [f.getPath().getName() for f in files if f.getPath().getName()[0] not in "_."]
    if len(data) != 1:
        raise ValueError(f"{path} holds {len(data)} data files instead of one")
    back = read_model_csv(spark, path)
    if not (back.exceptAll(model).isEmpty() and model.exceptAll(back).isEmpty()):
        raise ValueError(f"the rows in {path} differ from the model")
    return back


def run_model_csv_single_file(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Export the alpha-rule model to ``path`` as one headerless ``;`` file,
    replacing an earlier export, check it and read it back."""
    model = _train(spark, folder, "alpha").table(floor=bayes.PROBABILITY_FLOOR)
    write_model_csv(model, path, single_file=True)
    return checked_model_csv(model, path)


def model_csv_single_file(spark: SparkSession, folder: str) -> DataFrame:
    return run_model_csv_single_file(spark, folder, fresh_location(spark, "model-single-csv"))


# ------------------------------------------------------------------ DuckDB
# DuckDB statements for the classifier jobs over the same tables.

_DOCS = ("SELECT row_number() OVER () AS doc, review_id AS id, label, business_id, text, "
         + word_tokens_sql() + " AS tokens FROM {table} WHERE label IN (0, 4)")
MODEL_CTE = (
    f"d AS ({_DOCS.replace('{table}', 'review_train')}), "
    "t AS (SELECT label, unnest(tokens) AS word FROM d), "
    "f AS (SELECT word, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n0, "
    "sum(CASE WHEN label = 4 THEN 1 ELSE 0 END) AS n4 FROM t GROUP BY word), "
    "tot AS (SELECT coalesce(sum(n0), 0) AS tot0, coalesce(sum(n4), 0) AS tot4, count(*) AS vocab FROM f), "
    "m AS (SELECT word, CAST(n0 + 1 AS DOUBLE) / (tot0 + vocab) AS p0, CAST(n4 + 1 AS DOUBLE) / (tot4 + vocab) AS p4 "
    "FROM f, tot), "
    "pr AS (SELECT CAST(tot0 AS DOUBLE) / nullif(tot0 + tot4, 0) AS q0, CAST(tot4 AS DOUBLE) / nullif(tot0 + tot4, 0) AS q4 "
    "FROM tot)")
TEST_CTE = (
    f"td AS ({_DOCS.replace('{table}', 'review_test')}), "
    "tt AS (SELECT doc, id, label, business_id, "
    "unnest(list_transform(range(len(tokens)), lambda i: {'word': tokens[i + 1], 'pos': i}), "
    "recursive := true) FROM td), "
    "tk AS (SELECT tt.*, greatest(p0, 1e-322) AS c0, greatest(p4, 1e-322) AS c4, p0, p4 "
    "FROM tt JOIN m USING (word)), "
    "dl AS (SELECT doc, any_value(id) AS id, any_value(label) AS label, sum(ln(c0)) AS log_negative, "
    "sum(ln(c4)) AS log_positive, count(*) AS known_tokens, sum(ln(p0)) AS s0, sum(ln(p4)) AS s4 "
    "FROM tk GROUP BY doc), "
    "lg AS (SELECT td.doc, td.id, td.label, td.business_id, ln(q0) + coalesce(s0, 0) AS score_negative, "
    "ln(q4) + coalesce(s4, 0) AS score_positive FROM td LEFT JOIN dl USING (doc), pr)")

NB_LIKELIHOODS_SQL = f"WITH {MODEL_CTE} SELECT word, p0 AS prob_negative, p4 AS prob_positive FROM m"
NB_PRIORS_SQL = f"WITH {MODEL_CTE} SELECT q0 AS negative_proportion, q4 AS positive_proportion FROM pr"
NB_MODEL_SQL = (f"WITH {MODEL_CTE} SELECT word, p0 AS prob_negative, p4 AS prob_positive, "
                "CAST(tot0 AS BIGINT) AS negative_count, CAST(tot4 AS BIGINT) AS positive_count, "
                "CAST(tot0 + tot4 AS BIGINT) AS total_count FROM m, tot")
NB_TOKEN_LIKELIHOODS_SQL = (f"WITH {MODEL_CTE}, {TEST_CTE} SELECT id, label, word, c0 AS prob_negative, "
                            "c4 AS prob_positive FROM tk")
NB_DOC_LIKELIHOODS_SQL = (f"WITH {MODEL_CTE}, {TEST_CTE} SELECT id, label, log_negative, log_positive, "
                          "exp(log_negative) AS negative_prob, exp(log_positive) AS positive_prob FROM dl")
NB_PREDICT_LINEAR_SQL = (f"WITH {MODEL_CTE}, {TEST_CTE} SELECT id, label, CASE WHEN q0 * exp(log_negative) > "
                         "q4 * exp(log_positive) THEN 0 ELSE 4 END AS prediction FROM dl, pr")
NB_PREDICT_LOG_SQL = (f"WITH {MODEL_CTE}, {TEST_CTE} SELECT id, label, CASE WHEN score_negative > score_positive "
                      "THEN 0 ELSE 4 END AS prediction, score_negative, score_positive FROM lg")
NB_PREDICT_SWAPPED_SQL = (
    f"WITH {MODEL_CTE}, {TEST_CTE}, "
    "pl AS (SELECT doc, list(p0 ORDER BY pos) AS l0, list(p4 ORDER BY pos) AS l4 FROM tk GROUP BY doc), "
    "sw AS (SELECT td.id, td.label, list_reduce(list_prepend(1.0::DOUBLE, coalesce(l0, [])), lambda a, b: a * b) AS L0, "
    "list_reduce(list_prepend(1.0::DOUBLE, coalesce(l4, [])), lambda a, b: a * b) AS L4 "
    "FROM td LEFT JOIN pl USING (doc)) "
    "SELECT id, label, CASE WHEN q0 * L4 < q4 * L0 THEN 0 ELSE 4 END AS prediction FROM sw, pr")
NB_ACCURACY_SQL = (f"WITH {MODEL_CTE}, {TEST_CTE}, p AS (SELECT label, CASE WHEN score_negative > score_positive "
                   "THEN 0 ELSE 4 END AS prediction FROM lg) SELECT count(*) AS total_predictions, "
                   "count(*) FILTER (WHERE prediction = label) AS correct_predictions, "
                   "100.0 * count(*) FILTER (WHERE prediction = label) / nullif(count(*), 0) AS accuracy_percentage "
                   "FROM p")
CONFUSION_COUNTS_SQL = (f"WITH {MODEL_CTE}, {TEST_CTE} SELECT label, CASE WHEN score_negative > score_positive "
                        "THEN 0 ELSE 4 END AS prediction, count(*) AS reviews FROM lg GROUP BY ALL")
UNDERFLOW_REPORT_SQL = (f"WITH {MODEL_CTE}, {TEST_CTE} SELECT id, label, known_tokens, log_negative, log_positive "
                        "FROM dl WHERE exp(log_negative) = 0 AND exp(log_positive) = 0")
BUSINESS_SENTIMENT_SQL = (f"WITH {MODEL_CTE}, {TEST_CTE}, p AS (SELECT business_id, CASE WHEN score_negative > "
                          "score_positive THEN 0 ELSE 4 END AS prediction FROM lg) SELECT business_id, "
                          "count(*) AS reviews, count(*) FILTER (WHERE prediction = 4) AS predicted_positive, "
                          "count(*) FILTER (WHERE prediction = 4) / count(*) AS positive_share FROM p GROUP BY 1")
TOP_CLASS_WORDS_SQL = (
    f"WITH {MODEL_CTE}, s AS (SELECT 0 AS label, word, ln(p0) - ln(p4) AS score FROM m "
    "UNION ALL SELECT 4, word, ln(p4) - ln(p0) FROM m), "
    "r AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY score DESC, word) AS INTEGER) AS rank, "
    "word, score FROM s) SELECT * FROM r WHERE rank <= 20")
KFOLD_ACCURACY_SQL = (
    f"WITH d AS ({_DOCS.replace('{table}', 'review_train')}), dd AS (SELECT *, CAST(id % 5 AS INTEGER) AS fold FROM d), "
    "folds AS (SELECT range AS fold FROM range(5)), "
    "t AS (SELECT fold AS src, label, unnest(tokens) AS word FROM dd), "
    "f AS (SELECT folds.fold, word, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n0, "
    "sum(CASE WHEN label = 4 THEN 1 ELSE 0 END) AS n4 FROM folds JOIN t ON t.src <> folds.fold GROUP BY ALL), "
    "tot AS (SELECT fold, sum(n0) AS tot0, sum(n4) AS tot4, count(*) AS vocab FROM f GROUP BY fold), "
    "m AS (SELECT fold, word, ln(CAST(n0 + 1 AS DOUBLE) / (tot0 + vocab)) AS l0, ln(CAST(n4 + 1 AS DOUBLE) / (tot4 + vocab)) AS l4 "
    "FROM f JOIN tot USING (fold)), "
    "tt AS (SELECT doc, fold, unnest(tokens) AS word FROM dd), "
    "s AS (SELECT doc, sum(l0) AS s0, sum(l4) AS s4 FROM tt JOIN m USING (fold, word) GROUP BY doc), "
    "p AS (SELECT dd.fold, dd.label, CASE WHEN ln(tot0 / (tot0 + tot4)) + coalesce(s0, 0) > ln(tot4 / (tot0 + tot4)) + "
    "coalesce(s4, 0) THEN 0 ELSE 4 END AS prediction FROM dd LEFT JOIN s USING (doc) JOIN tot USING (fold)) "
    "SELECT CAST(fold AS INTEGER) AS fold, count(*) AS total_predictions, count(*) FILTER (WHERE prediction = label) "
    "AS correct_predictions, 100.0 * count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy_percentage "
    "FROM p GROUP BY fold")
RULE_DISAGREEMENT_SQL = (
    f"WITH {MODEL_CTE}, {TEST_CTE}, "
    "pl AS (SELECT doc, list(p0 ORDER BY pos) AS l0, list(p4 ORDER BY pos) AS l4 FROM tk GROUP BY doc), "
    "r AS (SELECT td.id, td.label, "
    "CASE WHEN dl.doc IS NULL THEN NULL WHEN q0 * exp(dl.log_negative) > q4 * exp(dl.log_positive) THEN 0 "
    "ELSE 4 END AS linear, "
    "CASE WHEN q0 * list_reduce(list_prepend(1.0::DOUBLE, coalesce(l4, [])), lambda a, b: a * b) < "
    "q4 * list_reduce(list_prepend(1.0::DOUBLE, coalesce(l0, [])), lambda a, b: a * b) THEN 0 ELSE 4 END AS swapped, "
    "CASE WHEN lg.score_negative > lg.score_positive THEN 0 ELSE 4 END AS log_rule "
    "FROM td LEFT JOIN dl USING (doc) LEFT JOIN pl USING (doc) JOIN lg USING (doc), pr) "
    "SELECT id, label, linear, swapped, log_rule FROM r "
    "WHERE linear IS NULL OR linear <> swapped OR swapped <> log_rule")
_RULES_CTE = (
    f"{MODEL_CTE}, {TEST_CTE}, "
    "pl AS (SELECT doc, list(p0 ORDER BY pos) AS l0, list(p4 ORDER BY pos) AS l4 FROM tk GROUP BY doc), "
    "rr AS (SELECT td.id, td.label, len(td.tokens) AS n_tokens, "
    "CASE WHEN dl.doc IS NULL THEN NULL WHEN q0 * exp(dl.log_negative) > q4 * exp(dl.log_positive) THEN 0 "
    "ELSE 4 END AS linear, "
    "CASE WHEN lg.score_negative > lg.score_positive THEN 0 ELSE 4 END AS log_rule "
    "FROM td LEFT JOIN dl USING (doc) JOIN lg USING (doc), pr)")
CLASS_REPORT_SQL = (
    f"WITH {MODEL_CTE}, {TEST_CTE}, p AS (SELECT label, CASE WHEN score_negative > score_positive THEN 0 ELSE 4 "
    "END AS prediction FROM lg), c AS (SELECT unnest([0, 4]) AS cls), "
    "mt AS (SELECT cls AS label, count(*) FILTER (WHERE p.label = cls) AS support, "
    "count(*) FILTER (WHERE prediction = cls) AS predicted, "
    "count(*) FILTER (WHERE p.label = cls AND prediction = cls) AS true_positive FROM c, p GROUP BY cls) "
    "SELECT label, support, predicted, true_positive, true_positive / nullif(predicted, 0) AS precision, "
    "true_positive / nullif(support, 0) AS recall, 2 * (true_positive / nullif(predicted, 0)) * "
    "(true_positive / nullif(support, 0)) / nullif(true_positive / nullif(predicted, 0) + "
    "true_positive / nullif(support, 0), 0) AS f1 FROM mt")
RULE_ACCURACY_BY_LENGTH_SQL = (
    f"WITH {_RULES_CTE} SELECT CASE WHEN n_tokens = 0 THEN 0 ELSE CAST(1 AS BIGINT) << (length(bin(n_tokens)) - 1) "
    "END AS length_bucket, count(*) AS documents, count(linear) AS linear_scored, "
    "count(*) FILTER (WHERE linear = label) AS linear_correct, count(*) FILTER (WHERE log_rule = label) "
    "AS log_correct FROM rr GROUP BY 1")
