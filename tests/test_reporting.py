"""Reporting jobs against DuckDB statements of their results."""

import datetime

import pytest
from pyspark.sql import functions as F

from tally.operators.history import benchmark_change_points
from tally.plans import reporting as r
from conftest import duck, odd_dir, same_bag, sf_dir, sig_rows

CASES = [
    (r.query_history_latest, r.QUERY_HISTORY_LATEST_SQL),
    (r.run_tag_orphans, r.RUN_TAG_ORPHANS_SQL),
    (r.failed_query_summary, r.FAILED_QUERY_SUMMARY_SQL),
    (r.successful_runs, r.SUCCESSFUL_RUNS_SQL),
    (r.tag_runs, r.TAG_RUNS_SQL),
    (r.contended_runs, r.CONTENDED_RUNS_SQL),
    (r.warehouse_uptime, r.WAREHOUSE_UPTIME_SQL),
    (r.benchmark_change_points, r.BENCHMARK_CHANGE_POINTS_SQL),
    (r.phase_totals, r.PHASE_TOTALS_SQL),
    (r.phase_comparison, r.PHASE_COMPARISON_SQL),
    (r.phase_statement_means, r.PHASE_STATEMENT_MEANS_SQL),
    (r.tpch_query_means, r.TPCH_QUERY_MEANS_SQL),
    (r.elapsed_percentiles, r.ELAPSED_PERCENTILES_SQL),
    (r.tpch_scaling_series, r.TPCH_SCALING_SERIES_SQL),
    (r.sentiment_phase_log, r.SENTIMENT_PHASE_LOG_SQL),
    (r.tpch_sweep_log, r.TPCH_SWEEP_LOG_SQL),
    (r.timing_log_roundtrip, r.TIMING_LOG_ROUNDTRIP_SQL),
    (r.timing_log_read, r.TIMING_LOG_READ_SQL),
    (r.log_phase_comparison, r.LOG_PHASE_COMPARISON_SQL),
    (r.log_query_means, r.LOG_QUERY_MEANS_SQL),
    (r.log_scaling_series, r.LOG_SCALING_SERIES_SQL),
    (r.tpch_size_speedup, r.TPCH_SIZE_SPEEDUP_SQL),
]


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, folder, query, sql):
    got = sig_rows([_plain(tuple(x)) for x in query(spark, folder).collect()])
    want = sig_rows([_plain(tuple(x)) for x in duck(folder).execute(sql).fetchall()])
    assert len(got) == len(want)
    assert same_bag(got, want)


# Published per-phase timings (seconds) of three repetitions, as a phase log
# with the CR CR LF line ends such files carry, plus a blank line, a short
# line and a line with an unreadable number.
PUBLISHED = {"SQL_TRAIN": (15.755, 15.289, 15.437), "SQL_PREDICT": (8.407, 9.056, 8.601),
             "UDTF_TRAIN": (48.662, 47.646, 50.140), "UDTF_PREDICT": (5.913, 5.785, 5.768)}


def test_phase_log_file_gives_published_means(spark, scratch_dir):
    import os
    from tally.operators import history as hist
    from tally.sources import runlog
    lines = [f"{rep};{phase};{secs};{round(secs * 1000)}" for phase, runs in PUBLISHED.items()
             for rep, secs in enumerate(runs)]
    lines += ["", "0;SQL_TRAIN;1.0", "1;SQL_TRAIN;n/a;100"]
    folder = os.path.join(scratch_dir, "published-log")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0_sentiment_stats.csv"), "wb") as fh:
        fh.write("".join(line + "\r\r\n" for line in lines).encode())
    rows = runlog.read_log(spark, folder, "phase")
    assert rows.count() == 12
    means = {r.phase: (round(r.sql_seconds, 3), round(r.udtf_seconds, 3))
             for r in hist.compare_implementations(rows).collect()}
    assert means == {"TRAIN": (15.494, 48.816), "PREDICT": (8.688, 5.822)}


def test_contended_runs_equal_a_count_of_pairs(spark):
    """Made-up queries with many equal times, instant ones and one hot warehouse."""
    import datetime as dt
    import random
    from tally.operators import history as hist
    from tally.sources.tables import HISTORY_SCHEMA
    rnd = random.Random(5)
    moment = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n)
    spans = [(f"q{i}", rnd.choice(["hot"] * 8 + ["cold", None]), s := rnd.randrange(60), s + rnd.choice([0, 0, 1, 5, 30])) for i in range(400)]
    rows = [{f.name: None for f in HISTORY_SCHEMA} | dict(
        query_id=q, warehouse_name=w, start_time=moment(s), end_time=None if i % 9 == 0 else moment(e), fetched_at=moment(e),
        execution_status="RUNNING" if i % 9 == 0 else "SUCCESS", user_name="BENCH_SVC", total_elapsed_time=i)
        for i, (q, w, s, e) in enumerate(spans)]
    history = spark.createDataFrame([tuple(r[f.name] for f in HISTORY_SCHEMA) for r in rows + rows[:50]], HISTORY_SCHEMA).repartition(5)
    tags = spark.createDataFrame([(q, "tpch") for q, *_ in spans[::2] + spans[:9]], "query_id string, suite string")
    got = {x.query_id: x.other_queries for x in hist.contended_runs(history, tags).collect()}
    want = {q: sum(w is not None and w == w2 and q != q2 and s2 < e and s < e2 for q2, w2, s2, e2 in spans)
            for i, (q, w, s, e) in enumerate(spans) if (i % 2 == 0 or i < 9) and i % 9}
    assert got == want


def test_change_points_of_tied_and_long_series(spark):
    """Invented run times: equal splits take the earliest, equal times explain
    nothing, and a factor on all times moves no split."""
    times = {"flat": [7] * 5, "tied": [1, 2, 1], "once": [5], "slower": [100, 101] * 300 + [900, 901] * 200}
    start = datetime.datetime(2024, 1, 1)
    found = {}
    for factor in (1, 1_000):
        runs = [(f"{name}{i:04}", name, start + datetime.timedelta(minutes=i), t * factor) for name, ts in times.items() for i, t in enumerate(ts)]
        history = spark.createDataFrame(runs, "query_id string, schema_name string, start_time timestamp_ntz, total_elapsed_time long").withColumns({
            "warehouse_size": F.lit(None).cast("string"), "execution_status": F.lit("SUCCESS"), "user_name": F.lit("BENCH_SVC"), "fetched_at": F.col("start_time")})
        tags = history.select("query_id", F.lit("tpch").alias("suite"), F.lit(1).alias("repetition"), F.lit(None).cast("string").alias("query_type"),
                              F.lit(0).alias("query_index"), F.lit(None).cast("int").alias("statement_no"))
        found[factor] = {x.schema_name: (x.runs_before, x.runs_after, x.explained and round(x.explained, 9))
                         for x in benchmark_change_points(history, tags).collect()}
    assert found[1] == found[1_000]
    assert found[1]["flat"] == (1, 4, None) and found[1]["tied"] == (1, 2, 0.25) and found[1]["slower"][:2] == (600, 400)
    assert found[1].keys() == {"flat", "tied", "slower"}
