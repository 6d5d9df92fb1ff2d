"""Whole classifier jobs against DuckDB statements of their results, and
the properties the jobs promise (stored tables, exported model file)."""

import os

import pytest
from pyspark.sql import functions as F

from tally.operators import bayes, corpus
from tally.operators.udtf import register_functions
from tally.plans import classifier, corpus_queries, sentiment_jobs as sj
from tally.sources.model_csv import read_model_csv, write_model_csv
from tally.sources.tables import read_reviews
from tally.sources.variant import to_variant_rows
from conftest import duck, odd_dir, same_bag, sf_dir, sig_rows

CASES = [
    (sj.sql_sentiment_train, sj.SQL_SENTIMENT_TRAIN_SQL),
    (sj.sql_sentiment_predict, sj.SQL_SENTIMENT_PREDICT_SQL),
    (sj.sql_sentiment_accuracy, sj.SQL_SENTIMENT_ACCURACY_SQL),
    (sj.udtf_sentiment_train, sj.UDTF_SENTIMENT_TRAIN_SQL),
    (sj.udtf_sentiment_predict, sj.UDTF_SENTIMENT_PREDICT_SQL),
    (sj.udtf_sentiment_accuracy, sj.UDTF_SENTIMENT_ACCURACY_SQL),
    (sj.variant_sentiment_run, sj.UDTF_SENTIMENT_PREDICT_SQL),
    (classifier.model_csv_single_file, sj.UDTF_SENTIMENT_TRAIN_SQL),
    (sj.sentiment_log_run, sj.SENTIMENT_LOG_RUN_SQL),
]


def _fold_dotted_i(rows):
    # Full Unicode lowercasing maps U+0130 to "i" plus a combining dot above;
    # DuckDB's simple mapping drops the dot. Compare both as a plain "i".
    return [tuple(v.replace("i\u0307", "i") if isinstance(v, str) else v for v in r) for r in rows]


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_statement(spark, folder, query, sql):
    got = _fold_dotted_i(sig_rows([tuple(r) for r in query(spark, folder).collect()]))
    want = _fold_dotted_i(sig_rows(duck(folder).execute(sql).fetchall()))
    assert len(got) == len(want)
    assert same_bag(got, want)


def test_table_function_model_equals_dataframe_model(spark):
    folder = sf_dir("0.01")
    reviews = read_reviews(spark, folder)
    for parts in (1, 3, 8):
        udtf_model = sj.train_with_table_function(spark, reviews.repartition(parts))
        df_model = bayes.fit(reviews, "alpha").table(floor=bayes.PROBABILITY_FLOOR)
        assert udtf_model.exceptAll(df_model).count() == 0
        assert df_model.exceptAll(udtf_model).count() == 0


def test_table_function_scores_equal_dataframe_rule(spark, scratch_dir):
    folder = sf_dir("0.01")
    model = bayes.fit(read_reviews(spark, folder), "alpha").table(floor=bayes.PROBABILITY_FLOOR)
    path = os.path.join(scratch_dir, "shipped-model.csv")
    write_model_csv(model, path)
    test = read_reviews(spark, folder, "review_test")
    scored = sj.predict_with_table_function(spark, test, read_model_csv(spark, path))
    docs = corpus.documents(test, "alpha", keep=("text",))
    rule = bayes.predict_swapped(docs, bayes.fit(read_reviews(spark, folder), "alpha")).select(
        F.lower("text").alias("text"), "label", "prediction")
    assert scored.exceptAll(rule).count() == 0 and rule.exceptAll(scored).count() == 0


def test_model_csv_roundtrip_is_exact(spark, scratch_dir):
    # Made-up words that stress quoting: embedded and edge newlines, quotes,
    # separators and the literal word null.
    rows = [("a\nb", 1e-322, 0.5, 3, 4, 7), ("\nlead", 0.25, 1e-300, 3, 4, 7),
            ("trail\n", 0.1, 0.2, 3, 4, 7), ("null", 1 / 3, 2 / 3, 3, 4, 7),
            ('q"u;o\tte ', 5e-324, 1.0, 3, 4, 7)]
    from tally.sources.model_csv import MODEL_SCHEMA
    df = spark.createDataFrame(rows, MODEL_SCHEMA)
    for single in (False, True):
        path = os.path.join(scratch_dir, f"roundtrip-{single}.csv")
        write_model_csv(df, path, single_file=single)
        back = read_model_csv(spark, path)
        assert sorted(back.collect()) == sorted(df.collect())
    for folder in (sf_dir("0.01"), odd_dir()):
        got = classifier.model_csv_roundtrip(spark, folder)
        want = bayes.fit(read_reviews(spark, folder), "alpha").table(floor=bayes.PROBABILITY_FLOOR)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("first", ["soup\r\n", "soup\r", "\r\nsoup"])
def test_model_csv_may_begin_with_a_line_ending_in_a_word(spark, scratch_dir, first):
    from tally.sources.model_csv import MODEL_SCHEMA
    # made-up words, in this order in one file
    rows = [(word, 0.25, 0.5, 3, 4, 7) for word in (first, "tea", "a\n", "b\r\n", "c")]
    path = os.path.join(scratch_dir, f"line-ending-{first.encode().hex()}.csv")
    write_model_csv(spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1), path)
    assert sorted(map(tuple, read_model_csv(spark, path).collect())) == sorted(rows)


def test_materialize_twice_leaves_one_copy(spark, scratch_dir):
    from tally.plans import corpus_queries as cq
    folder = sf_dir("0.01")
    first = cq.run_materialize_table(spark, folder, "corpus_once", os.path.join(scratch_dir, "m1")).count()
    again = cq.run_materialize_table(spark, folder, "corpus_once", os.path.join(scratch_dir, "m2"))
    assert again.count() == first == spark.table("corpus_once").count()
    assert [f.dataType.simpleString() for f in again.schema.fields] == ["bigint", "int", "array<string>"]


def test_table_function_trains_on_variant_rows(spark):
    rows = spark.createDataFrame([(0, "Bad bad"), (4, "good"), (2, "fine"), (None, "x"), (4, None)], "label int, text string")
    to_variant_rows(rows).createOrReplaceTempView("variant_rows")
    register_functions(spark)
    got = spark.sql("SELECT word, sum(used_negative) AS n, sum(used_positive) AS p "
                    "FROM review_word_counts(TABLE(variant_rows)) GROUP BY word")
    assert sorted(map(tuple, got.collect())) == [("bad", 2, 0), ("good", 0, 1)]


def test_sql_users_set_the_probability_floor(spark):
    rows = spark.createDataFrame([(0, "bad bad bad"), (4, "good")], "label int, text string")
    sj.train_with_table_function(spark, rows)
    spark.sql("SET VARIABLE probability_floor = 0.5")
    model = {r.word: (r.prob_negative, r.prob_positive) for r in sj.train_with_table_function(spark, rows).collect()}
    spark.sql("SET VARIABLE probability_floor = DEFAULT")
    assert model == {"bad": (4 / 5, 0.5), "good": (0.5, 2 / 3)}


def test_single_file_export_fails_on_another_number_of_files(spark, scratch_dir):
    model = bayes.fit(read_reviews(spark, odd_dir()), "alpha").table()
    path = f"{scratch_dir}/one-file.csv"
    write_model_csv(model.repartition(5), path)
    with pytest.raises(ValueError, match="data files"):
        classifier.checked_model_csv(model, path)
    assert classifier.run_model_csv_single_file(spark, odd_dir(), path).count() == model.count()
    with pytest.raises(ValueError, match="differ"):
        classifier.checked_model_csv(model.limit(3), path)


def test_duplicate_texts_of_made_up_rows(spark, scratch_dir):
    rows = [(1, 1, 0, "a"), (2, 1, 4, "a"), (3, 1, None, "b"), (3, 1, 4, "b"), (4, 1, None, ""), (5, 1, None, ""), (6, 1, 0, None), (7, 1, 0, None)]
    folder = f"{scratch_dir}/duplicates"
    spark.createDataFrame(rows, "review_id long, business_id long, label int, text string").write.parquet(f"{folder}/review_train.parquet")
    assert sorted(map(tuple, corpus_queries.duplicate_texts(spark, folder).collect())) == [("", 2, 0), ("a", 2, 2)]
