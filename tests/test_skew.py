"""Operators over inputs where one key holds a large share of the rows:
results must stay whole and exact."""

import numpy as np
from pyspark.sql import functions as F

from tally.operators import corpus
from tally.operators.ranking import exact_percentiles
from tally.sources.tables import REVIEW_SCHEMA


def test_dense_ids_with_a_third_of_rows_repeated(spark):
    rows = [(i, 1, 4 if i % 2 else 0, "t") for i in range(1, 2001)] + [(7, 1, 4, "t")] * 1000
    df = spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(6)
    got = corpus.assign_review_ids(df).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, 3001))
    hot = [r.id for r in got if r.review_id == 7]
    assert len(hot) == 1001 and hot == list(range(hot[0], hot[0] + 1001))
    keys = [(-r.label, r.review_id) for r in got]
    assert keys == sorted(keys)


def test_exact_percentiles_with_one_hot_group(spark):
    rng = np.random.default_rng(7)
    hot = rng.integers(0, 1000, 5000)
    rows = [("hot", int(v)) for v in hot] + [("hot", 500)] * 2000 + [("cold", v) for v in (1, 2, 3, 10)] \
        + [(None, 4), (None, None)]
    df = spark.createDataFrame(rows, "g string, v bigint").repartition(5)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    all_hot = np.concatenate([hot, np.full(2000, 500)])
    assert got["hot"].runs == 7000
    assert got["hot"].p50 == np.percentile(all_hot, 50)
    assert abs(got["hot"].p95 - np.percentile(all_hot, 95)) < 1e-9
    assert (got["cold"].p50, got["cold"].p95) == (np.percentile([1, 2, 3, 10], 50), np.percentile([1, 2, 3, 10], 95))
    assert got[None].runs == 1 and got[None].p50 == 4.0


def test_hot_business_share_is_exact(spark):
    from tally.operators import bayes
    train = spark.createDataFrame([(1, 1, 4, "good"), (2, 2, 0, "bad")], REVIEW_SCHEMA)
    rows = [(i, 1, 4, "good good") for i in range(3000)] + [(10_000 + i, 2 + i % 5, 0, "bad") for i in range(100)]
    test = spark.createDataFrame(rows, REVIEW_SCHEMA).repartition(4)
    model = bayes.fit(train)
    preds = bayes.predict_log(bayes.scored_documents(test, model), model)
    shares = {r.business_id: (r.n, r.pos) for r in preds.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 4).alias("pos")).collect()}
    assert shares[1] == (3000, 3000)
    assert sum(n for n, _ in shares.values()) == 3100
