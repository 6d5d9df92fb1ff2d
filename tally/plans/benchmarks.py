"""Benchmark runners: time TPC-H Q1, Q5 and Q18 over scales and compute
sizes, and time both classifier implementations' training and prediction
phases; store the timings in the semicolon log layouts the reporting jobs
read.

A run's compute size is the number of cores that its session has, so a
comparison of sizes takes one sweep per session and the logs together; scales
are folders of tables. Caching is off in the sense that matters: no cached
table or result survives from one run to the next (the session's cache is
cleared before every run, and Spark keeps no result cache of its own).

Each TPC-H run is executed to the end by writing to Spark's ``noop``
sink, which runs the whole plan on the executors without collecting rows
to the driver. The classifier phases store their tables, which is their
work. Elapsed time is wall-clock time around each run on the driver,
which is what a caller waits for.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tally.plans import sentiment_jobs as sj
from tally.plans import tpch
from tally.session import fresh_location
from tally.sources import runlog

REPETITIONS = 3
TPCH_QUERIES: dict[int, Callable[[SparkSession, str], DataFrame]] = {
    0: tpch.tpch_q1, 1: partial(tpch.tpch_q5, start="1996-01-01"), 2: tpch.tpch_q18}

SWEEP_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()), T.StructField("query_index", T.IntegerType()),
    T.StructField("schema_name", T.StringType()), T.StructField("warehouse_size", T.StringType()),
    T.StructField("elapsed_seconds", T.DoubleType()), T.StructField("elapsed_milli", T.LongType()),
])
PHASE_SCHEMA = T.StructType([
    T.StructField("repetition", T.IntegerType()), T.StructField("query_type", T.StringType()),
    T.StructField("elapsed_seconds", T.DoubleType()), T.StructField("elapsed_milli", T.LongType()),
])


def _timed(spark: SparkSession, work: Callable[[], object]) -> int:
    """Milliseconds of wall-clock time for ``work()``, starting cold."""
    spark.catalog.clearCache()
    start = time.perf_counter()
    work()
    return int(round((time.perf_counter() - start) * 1000))


def run_tpch_sweep(spark: SparkSession, scales: Mapping[str, str], output: str,
                   repetitions: int = REPETITIONS) -> DataFrame:
    """Run each query ``repetitions`` times on every scale (name -> folder of
    tables), store the timings under ``output`` as the six-field sweep log and
    return them read back. The size field holds the session's cores."""
    size, rows = str(spark.sparkContext.defaultParallelism), []
    for repetition in range(repetitions):
        for schema_name, folder in scales.items():
            for index, query in TPCH_QUERIES.items():
                ms = _timed(spark, lambda: query(spark, folder).write.format("noop").mode("overwrite").save())
                rows.append((str(uuid.uuid4()), index, schema_name, size, ms / 1000.0, ms))
    timings = spark.createDataFrame(rows, SWEEP_SCHEMA)
    runlog.write_log(timings, output, runlog.SWEEP_FIELDS)
    return runlog.read_log(spark, output, "sweep").select(*runlog.SWEEP_FIELDS)


def scale_name(folder: str) -> str:
    """A scale's name: the last part of its folder's path."""
    return folder.rstrip("/").rsplit("/", 1)[-1]


def tpch_benchmark_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return run_tpch_sweep(spark, {scale_name(folder): folder}, fresh_location(spark, "tpch_benchmark_sweep"))


def run_sentiment_benchmark(spark: SparkSession, folder: str, output: str,
                            repetitions: int = REPETITIONS) -> DataFrame:
    """Time the four classifier phases ``repetitions`` times: SQL-style
    training and prediction (every step stored), table-function training
    (model stored and exported) and prediction (from the exported file).
    Store the phase log under ``output/log`` and return it read back."""
    rows = []
    for repetition in range(repetitions):
        run = f"{output}/run-{repetition}"
        ms = _timed(spark, lambda: sj.run_sql_sentiment_train(spark, folder, f"{run}/sql_train"))
        rows.append((repetition, "SQL_TRAIN", ms / 1000.0, ms))
        ms = _timed(spark, lambda: sj.run_sql_sentiment_predict(spark, folder, f"{run}/sql_predict",
                                                                 trained=f"{run}/sql_train"))
        rows.append((repetition, "SQL_PREDICT", ms / 1000.0, ms))
        exported: list[str] = []
        ms = _timed(spark, lambda: exported.append(
            sj.run_udtf_sentiment_train(spark, folder, f"{run}/udtf_train")[1]))
        rows.append((repetition, "UDTF_TRAIN", ms / 1000.0, ms))
        ms = _timed(spark, lambda: sj.run_udtf_sentiment_predict(spark, folder, f"{run}/udtf_predict",
                                                                  model_path=exported[0]))
        rows.append((repetition, "UDTF_PREDICT", ms / 1000.0, ms))
    timings = spark.createDataFrame(rows, PHASE_SCHEMA)
    runlog.write_log(timings, f"{output}/log", runlog.PHASE_FIELDS)
    return runlog.read_log(spark, f"{output}/log", "phase").select(*runlog.PHASE_FIELDS)


def sentiment_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return run_sentiment_benchmark(spark, folder, fresh_location(spark, "sentiment_benchmark"))
