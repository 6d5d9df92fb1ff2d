"""Golden classifier fixture: five training reviews and eight held-out rows
chosen so the three decision rules disagree."""

import math

import pytest
from pyspark.sql import functions as F

from tally.operators import bayes, corpus
from tally.sources.tables import REVIEW_SCHEMA

TRAIN = [
    (1, 10, 4, "very powerful"),
    (2, 10, 4, "the most fun film of the summer"),
    (3, 11, 0, "just plain boring"),
    (4, 11, 0, "entirely predictable and lacks energy"),
    (5, 12, 0, "no surprises and very few laughs"),
]
TEST = [
    (1, 1, 0, "predictable with no fun"),
    (2, 1, 4, "very"),
    (3, 2, 4, "fun film"),
    (4, 2, 0, "boring"),
    (5, 3, 0, "zzz"),
    (6, 3, 4, "!!!"),
    (7, 3, 0, " ".join(["boring"] * 300)),
    (8, 4, 2, "fun"),
]
LOG_SCORES = {1: (-9.689224, -10.347010), 2: (-3.329650, -3.612418), 3: (-7.549158, -6.286567),
              4: (-3.329650, -4.305565), 5: (-0.496437, -0.938270), 6: (-0.496437, -0.938270),
              7: (-850.460440, -1011.127019)}
LINEAR = {1: 0, 2: 0, 3: 4, 4: 0, 7: 4}
SWAPPED = {1: 4, 2: 4, 3: 4, 4: 0, 5: 4, 6: 4, 7: 4}
LOG = {1: 0, 2: 0, 3: 4, 4: 0, 5: 0, 6: 0, 7: 0}


@pytest.fixture(scope="module")
def golden(spark):
    train = spark.createDataFrame(TRAIN, REVIEW_SCHEMA)
    test = spark.createDataFrame(TEST, REVIEW_SCHEMA)
    return train, test


def test_golden_model(golden):
    train, _ = golden
    for tok in ("word", "alpha"):
        model = bayes.fit(train, tok)
        t = model.totals.collect()[0]
        assert (t.negative_count, t.positive_count, t.total_count, t.vocabulary) == (14, 9, 23, 20)
        probs = {r.word: (r.prob_negative, r.prob_positive) for r in model.likelihoods().collect()}
        assert probs["very"] == (2 / 34, 2 / 29)
        assert probs["the"] == (1 / 34, 3 / 29)
        assert probs["and"] == (3 / 34, 1 / 29)
        assert math.isclose(sum(p[0] for p in probs.values()), 1.0)
        assert math.isclose(sum(p[1] for p in probs.values()), 1.0)
        pr = model.priors().collect()[0]
        assert (pr.negative_proportion, pr.positive_proportion) == (14 / 23, 9 / 23)


def test_golden_rules(golden):
    train, test = golden
    model = bayes.fit(train)
    log = {r.id: r for r in bayes.predict(test, model, "log").collect()}
    assert {k: r.prediction for k, r in log.items()} == LOG
    for k, (s0, s4) in LOG_SCORES.items():
        assert round(log[k].score_negative, 6) == s0 and round(log[k].score_positive, 6) == s4
    assert {r.id: r.prediction for r in bayes.predict(test, model, "linear").collect()} == LINEAR
    assert {r.id: r.prediction for r in bayes.predict(test, model, "swapped").collect()} == SWAPPED


def test_golden_accuracy(golden):
    train, test = golden
    model = bayes.fit(train)
    acc = {rule: bayes.accuracy(bayes.predict(test, model, rule)).collect()[0] for rule in bayes.RULES}
    assert (acc["linear"].total_predictions, acc["linear"].correct_predictions) == (5, 3)
    assert (acc["swapped"].total_predictions, acc["swapped"].correct_predictions) == (7, 4)
    assert (acc["log"].total_predictions, acc["log"].correct_predictions) == (7, 5)


def test_repeated_rows_stay_separate(spark):
    rows = [(1, 1, 4, "good good film"), (1, 1, 4, "good good film"), (2, 1, 0, "bad film")]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    bag = sorted(corpus.bag_of_words(corpus.documents(df)).collect())
    assert [tuple(r) for r in bag] == [(1, 4, "film", 1), (1, 4, "film", 1), (1, 4, "good", 2),
                                       (1, 4, "good", 2), (2, 0, "bad", 1), (2, 0, "film", 1)]
    preds = bayes.predict(df, bayes.fit(df), "log").collect()
    assert len(preds) == 3


def test_empty_and_one_class(spark):
    empty = spark.createDataFrame([(1, 1, 2, "x")], REVIEW_SCHEMA)
    model = bayes.fit(empty)
    assert model.priors().collect()[0] == (None, None)
    one = spark.createDataFrame([(1, 1, 4, "good"), (2, 1, 0, None)], REVIEW_SCHEMA)
    m1 = bayes.fit(one)
    preds = {r.id: r.prediction for r in bayes.predict(one, m1, "log").collect()}
    assert preds == {1: 4, 2: 4}


def test_dense_ids(spark):
    rows = [(i, 1, [0, 4, 2, None][i % 4], "t") for i in range(1, 200)] + [(5, 1, 4, "t")] * 3
    df = spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(7)
    got = corpus.assign_review_ids(df).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, len(got) + 1))
    keys = [(-r.label, r.review_id) for r in got]
    assert keys == sorted(keys)
    assert len(got) == sum(1 for r in rows if r[2] in (0, 4))


def test_model_does_not_depend_on_row_order_or_partitioning(spark):
    import os
    from tally.sources.tables import read_reviews
    reviews = read_reviews(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    base = bayes.fit(reviews).table()
    for parts in (1, 5):
        shuffled = reviews.orderBy(F.rand(parts)).repartition(parts)
        other = bayes.fit(shuffled).table()
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_likelihood_columns_sum_to_one(spark):
    import os
    from tally.sources.tables import read_reviews
    reviews = read_reviews(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    for tok in ("word", "alpha"):
        sums = bayes.fit(reviews, tok).likelihoods().agg(F.sum("prob_negative"), F.sum("prob_positive")).first()
        assert math.isclose(sums[0], 1.0, rel_tol=1e-9) and math.isclose(sums[1], 1.0, rel_tol=1e-9)


def test_product_and_log_rules_agree_without_underflow(spark):
    import os
    from tally.sources.tables import read_reviews
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    model = bayes.fit(read_reviews(spark, folder))
    docs = bayes.scored_documents(read_reviews(spark, folder, "review_test"), model)
    lik = bayes.doc_likelihoods(docs, model).where(
        (F.col("log_negative") > -700) & (F.col("log_positive") > -700)).select("doc_key")
    rules = bayes.score_all_rules(docs, model).join(lik, "doc_key")
    assert rules.count() > 0
    assert rules.where(F.col("linear") != F.col("log_rule")).count() == 0


def test_corpus_with_generated_ids(spark):
    rows = [(30, 1, 0, "bad food"), (10, 1, 4, "good"), (20, 1, 4, "great food"), (40, 1, 2, "meh")]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in corpus.prepare_corpus(df, id_col=None).collect())
    assert got == [(1, 4, ["good"]), (2, 4, ["great", "food"]), (3, 0, ["bad", "food"])]


def test_variant_rows_read_back(spark, tmp_path):
    from tally.sources.variant import REVIEW_FIELDS, extract_fields, read_variant
    rows = [(1, 2, 4, "good"), (3, 4, None, None)]
    path = str(tmp_path / "reviews")
    spark.createDataFrame(rows, REVIEW_SCHEMA).write.parquet(path)
    back = extract_fields(read_variant(spark, path), REVIEW_FIELDS)
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted(rows, key=str)


def test_length_buckets_are_exact_powers_of_two(spark):
    values = [0, 1, 2, 3, 4, 1023, 1024, 1025, 7000, 2 ** 29, 2 ** 29 - 1]
    df = spark.createDataFrame([(v,) for v in values], "n int")
    got = {r.n: r.b for r in df.select("n", bayes.length_bucket(F.col("n")).alias("b")).collect()}
    assert got == {v: (0 if v == 0 else 1 << (v.bit_length() - 1)) for v in values}
