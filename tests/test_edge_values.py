"""Results written by hand for inputs that the given tables lack."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tally import session
from tally.functions.feed import parse_feed
from tally.operators import bayes, history
from tally.plans import tpch
from tally.sources import runlog
from tally.streaming.feed_streams import hour_of


def test_scaling_series_keeps_groups_without_a_known_scale(spark):
    means = spark.createDataFrame([(1, "TPCH_SF10", "Small", 1.0), (1, "TPCH_SF1", "Small", math.e), (5, "OTHER", "Small", 9.0)],
                                  "query_number int, schema_name string, warehouse_size string, mean_milli double")
    got = {r.query_number: [(s.schema_name, s.ln_mean_milli) for s in r.series] for r in history.scaling_series(means).collect()}
    assert got == {1: [("TPCH_SF1", 1.0), ("TPCH_SF10", 0.0)], 5: []}


def test_speedup_keeps_unknown_sizes(spark):
    means = spark.createDataFrame([(1, "S", "X-Small", 8.0), (1, "S", "Large", 2.0), (1, "S", None, 4.0), (5, "S", "Huge", 4.0)],
                                  "query_number int, schema_name string, warehouse_size string, mean_milli double")
    got = {(r.query_number, r.warehouse_size): r.speedup for r in history.size_speedup(means).collect()}
    assert got == {(1, "X-Small"): 1.0, (1, "Large"): 4.0, (1, None): None, (5, "Huge"): None}


def test_every_fold_has_a_row(spark):
    rows = [(5, 0, "bad"), (10, 4, "good")]
    got = bayes.kfold_accuracy(spark.createDataFrame(rows, "review_id long, label int, text string"), 5)
    assert sorted((r.fold, r.total_predictions, r.accuracy_percentage is None) for r in got.collect()) == [
        (0, 2, False), (1, 0, True), (2, 0, True), (3, 0, True), (4, 0, True)]


def test_log_numbers(spark):
    seconds = ["1.5", " 2 ", "1e3", "NaN", "1.5d", "1500f", "Infinity", "0x1", ""]
    lines = spark.createDataFrame([("a_sentiment_stats.csv", i, f"0;SQL_TRAIN;{s};1500\r\r") for i, s in enumerate(seconds)],
                                  "file_name string, line_no long, line string")
    assert sorted(r.elapsed_seconds for r in runlog.parse_lines(lines).collect()) == [1.5, 2.0, 1000.0]


def test_feed_payloads(spark):
    """Made-up payloads, some deliberately corrupted."""
    payloads = ['{"a":1}', ' {"a":1}\n', '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1},null', '{"a":1}] x',
                '{"a":1}} x', '[1]', '{"a":', "1"]
    times = {"2024-02-01T10:00:00Z": dt.datetime(2024, 2, 1, 10), "2024-02-01 10:00:00.5": dt.datetime(2024, 2, 1, 10, 0, 0, 500_000),
             "2024": None, "2024-02-01": None, "2024-02-01T10:00:00+02:00": None}
    payloads += [f'{{"written_at":"{t}","label":"4\\n"}}' for t in times] + ['{"label":"+4"}']
    feed = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), 1, p) for i, p in enumerate(payloads)],
                                 "seq long, arrived_at timestamp_ntz, review_id long, payload string")
    got = {r.seq: r for r in parse_feed(feed).collect()}
    assert [bool(got[i].valid) for i in range(11)] == [True, True] + [False] * 9
    assert [got[i].written_at for i in range(11, 16)] == list(times.values())
    assert [got[i].label for i in range(11, 17)] == [None] * 5 + [4]


def test_year_from_a_leap_day(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)
    day = lambda *d: dt.datetime(*d)
    orders = table([(1, 1, day(1996, 2, 29)), (2, 1, day(1997, 2, 27)), (3, 1, day(1997, 2, 28))],
                   "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    lines = table([(i, 1, 10.0, 0.0) for i in (1, 2, 3)], "l_orderkey long, l_suppkey long, l_extendedprice double, l_discount double")
    got = tpch.local_supplier_volume(
        table([(1, 1)], "c_custkey long, c_nationkey long"), orders, lines, table([(1, 1)], "s_suppkey long, s_nationkey long"),
        table([(1, "N", 1)], "n_nationkey long, n_name string, n_regionkey long"), table([(1, "ASIA")], "r_regionkey long, r_name string"),
        start="1996-02-29").collect()
    assert [(r.n_name, float(r.revenue)) for r in got] == [("N", 20.0)]


def test_hours_ignore_the_session_time_zone(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 5, 7),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Kolkata", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows.select(hour_of("t").cast("string")).first()[0] == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_local_folders_are_refused_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.require_shared("file:/tmp/warehouse", "spark://host:7077")
    session.require_shared("file:/tmp/warehouse", "local[8]")
    session.require_shared("hdfs://store/warehouse", "yarn")
