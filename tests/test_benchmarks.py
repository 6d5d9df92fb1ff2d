"""Benchmark runners: one timing row per run, stored in the log layouts and
read back unchanged."""

import os

from tally.plans import benchmarks
from tally.sources import runlog
from conftest import sf_dir


def test_tpch_sweep_times_every_query_and_scale(spark, scratch_dir):
    out = os.path.join(scratch_dir, "sweep")
    scales = {"small": sf_dir("0.001"), "larger": sf_dir("0.01")}
    rows = benchmarks.run_tpch_sweep(spark, scales, out, repetitions=2)
    got = rows.collect()
    assert sorted((r.query_index, r.schema_name) for r in got) == sorted(2 * [(q, s) for q in (0, 1, 2) for s in scales])
    assert all(r.warehouse_size == "8" and r.elapsed_milli >= 0 for r in got)  # the test session's cores


def test_timed_region_query_finds_orders(spark):
    assert benchmarks.TPCH_QUERIES[1](spark, sf_dir("0.01")).count() > 0


def test_sweep_log_reads_back(spark, scratch_dir):
    out = os.path.join(scratch_dir, "sweep-back")
    got = benchmarks.run_tpch_sweep(spark, {"small": sf_dir("0.001")}, out, repetitions=1).collect()
    assert all(abs(r.elapsed_seconds * 1000 - r.elapsed_milli) < 1e-6 for r in got)
    back = runlog.read_log(spark, out, "sweep").select(*runlog.SWEEP_FIELDS)
    assert sorted(back.collect()) == sorted(got)


def test_sentiment_benchmark_times_four_phases(spark, scratch_dir):
    out = os.path.join(scratch_dir, "sentiment-bench")
    got = benchmarks.run_sentiment_benchmark(spark, sf_dir("0.001"), out, repetitions=1).collect()
    assert sorted(r.query_type for r in got) == ["SQL_PREDICT", "SQL_TRAIN", "UDTF_PREDICT", "UDTF_TRAIN"]
    assert all(r.repetition == 0 and r.elapsed_milli >= 0 for r in got)


def test_sentiment_benchmark_of_words_with_line_endings(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "line-endings")
    # made-up reviews whose only words end in a line ending
    rows = spark.createDataFrame([(1, 1, 0, "cold\r\n"), (2, 1, 4, "warm\r\n")], "review_id long, business_id long, label int, text string")
    for name in ("review_train", "review_test"):
        rows.write.parquet(f"{folder}/{name}.parquet")
    out = os.path.join(scratch_dir, "line-endings-bench")
    got = benchmarks.run_sentiment_benchmark(spark, folder, out, repetitions=1)
    assert got.count() == 4
    assert spark.read.parquet(f"{out}/run-0/udtf_predict/predictions").count() == 2
