"""Model selection, release and monitoring against DuckDB statements, and what
readers of released models see."""

import pytest
from pyspark.sql import functions as F

from tally.operators import bayes
from tally.plans import classifier, model_jobs as m
from tally.sources.releases import ModelReleases
from tally.sources.tables import REVIEW_SCHEMA, read_reviews
from conftest import duck, odd_dir, same_bag, sf_dir, sig_rows

CASES = [(m.model_tuning, m.MODEL_TUNING_SQL), (m.model_release_gate, m.MODEL_RELEASE_GATE_SQL),
         (m.model_drift_weekly, m.MODEL_DRIFT_WEEKLY_SQL), (m.business_complaints, m.BUSINESS_COMPLAINTS_SQL)]


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, folder, query, sql):
    assert same_bag(sig_rows([tuple(r) for r in query(spark, folder).collect()]), sig_rows(duck(folder).execute(sql).fetchall()))


def test_tuning_agrees_with_folds_and_stores_the_chosen_setting(spark, scratch_dir):
    folder = sf_dir("0.001")
    settings = {(r.tokenizer, r.smoothing): r for r in m.run_model_tuning(spark, folder, f"{scratch_dir}/tuned").collect()}
    folds = classifier.kfold_accuracy(spark, folder).agg(F.sum("total_predictions"), F.sum("correct_predictions")).first()
    assert (settings["word", 1.0].total_predictions, settings["word", 1.0].correct_predictions) == tuple(folds)
    chosen = next(r for r in settings.values() if r.chosen)
    stored = ModelReleases(spark, f"{scratch_dir}/tuned/model").current()
    assert (stored.tokenizer, stored.smoothing) == (chosen.tokenizer, chosen.smoothing)
    # with smoothing a, the likelihoods of a class add up to 1 over the vocabulary
    assert stored.likelihoods().agg(F.sum("prob_negative")).first()[0] == pytest.approx(1)


def test_readers_see_the_earlier_model_until_the_new_one_is_whole(spark, scratch_dir):
    releases = ModelReleases(spark, f"{scratch_dir}/releases")
    assert releases.current() is None
    fit = lambda text: bayes.fit(spark.createDataFrame([(1, 1, 4, text)], REVIEW_SCHEMA))
    words = lambda: {r.word for r in releases.current().counts.collect()}
    releases.publish(fit("first"))
    # a writer that stopped before its release was whole
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/releases/release-9")
    assert words() == {"first"}
    releases.publish(fit("second"))
    assert words() == {"second"}


def test_empty_feed_gives_equal_models(spark, scratch_dir):
    folder = f"{scratch_dir}/no-feed"
    for name in ("review_train", "review_test"):
        read_reviews(spark, sf_dir("0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{sf_dir('0.001')}/review_feed.parquet").limit(0).write.parquet(f"{folder}/review_feed.parquet")
    one, two = (tuple(r)[1:5] for r in m.model_release_gate(spark, folder).collect())
    assert one == two
