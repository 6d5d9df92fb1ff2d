"""Benchmark reporting jobs over the warehouse query history, the client's
run tags and old semicolon timing logs.

Each job reads a folder of tables; jobs that write log files take an output
location as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import history as h
from tally.session import fresh_location
from tally.sources import runlog
from tally.sources.store import TableStore
from tally.sources.tables import load_table


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "query_history")


def _tags(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "run_tags")


def _tagged(spark: SparkSession, folder: str, user: str = h.BENCH_USER) -> DataFrame:
    return h.tag_runs(_history(spark, folder), _tags(spark, folder), user)


def query_history_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per query id: its latest snapshot, all columns."""
    return h.latest_snapshots(_history(spark, folder))


def run_tag_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged ids missing from the history, and untagged benchmark queries."""
    return h.tag_orphans(_history(spark, folder), _tags(spark, folder))


def failed_query_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Queries and summed time per user and latest status."""
    return h.status_summary(_history(spark, folder))


def successful_runs(spark: SparkSession, folder: str, user: str = h.BENCH_USER) -> DataFrame:
    """One user's successful tagged statements, newest first."""
    return h.successful_runs(_history(spark, folder), _tags(spark, folder), user)


def tag_runs(spark: SparkSession, folder: str, user: str = h.BENCH_USER) -> DataFrame:
    """Each successful benchmark timing with the tag that produced it."""
    return _tagged(spark, folder, user)


def contended_runs(spark: SparkSession, folder: str, user: str = h.BENCH_USER) -> DataFrame:
    """Each successful tagged run with the number of other queries that ran on
    its warehouse meanwhile."""
    return h.contended_runs(_history(spark, folder), _tags(spark, folder), user)


def benchmark_change_points(spark: SparkSession, folder: str, user: str = h.BENCH_USER) -> DataFrame:
    """The moment at which each benchmark's run times changed most."""
    return h.benchmark_change_points(_history(spark, folder), _tags(spark, folder), user)


def warehouse_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken periods in which each warehouse was up, with their queries."""
    return h.warehouse_uptime(_history(spark, folder), _tags(spark, folder))


def phase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Statement count and summed time per repetition and classifier phase."""
    return h.phase_totals(_tagged(spark, folder)).select(
        "repetition", "query_type", "statements", "elapsed_milli", "elapsed_seconds")


def phase_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean phase seconds of the SQL and table-function implementations."""
    return h.compare_implementations(h.phase_totals(_tagged(spark, folder)))


def phase_statement_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and largest time of each statement of each classifier phase."""
    return h.statement_means(_tagged(spark, folder))


def tpch_query_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean time per TPC-H query, scale schema and compute size."""
    return h.query_means(h.tpch_runs(_tagged(spark, folder)))


def tpch_scaling_series(spark: SparkSession, folder: str) -> DataFrame:
    """Log mean milliseconds in scale order per TPC-H query and size."""
    return h.scaling_series(h.query_means(h.tpch_runs(_tagged(spark, folder))))


def tpch_size_speedup(spark: SparkSession, folder: str) -> DataFrame:
    """Speedup of each compute size over the smallest one run, per TPC-H
    query and scale."""
    return h.size_speedup(h.query_means(h.tpch_runs(_tagged(spark, folder))))


def elapsed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 95th percentile per TPC-H query, scale and size."""
    return h.elapsed_percentiles(h.tpch_runs(_tagged(spark, folder))).select(
        "query_number", "schema_name", "warehouse_size", "runs", "p50_milli", "p95_milli")


def approx_elapsed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile per compute size."""
    return h.approx_elapsed_percentiles(_history(spark, folder))


def run_sentiment_phase_log(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Total successful tagged classifier statements per repetition and
    phase and write them as the four-field ``;`` phase log under
    ``output``; returns the log read back."""
    rows = h.phase_totals(_tagged(spark, folder)).select(*runlog.PHASE_FIELDS)
    runlog.write_log(rows, output, runlog.PHASE_FIELDS)
    return runlog.read_log(spark, output, "phase").select(*runlog.PHASE_FIELDS)


def sentiment_phase_log(spark: SparkSession, folder: str) -> DataFrame:
    return run_sentiment_phase_log(spark, folder, fresh_location(spark, "sentiment_phase_log"))


def sweep_rows(tagged: DataFrame) -> DataFrame:
    """Successful tagged TPC-H runs in the six-field sweep layout."""
    return (tagged.where(F.col("suite") == "tpch")
            .select("query_id", "query_index", "schema_name", "warehouse_size",
                    (F.col("elapsed_milli") / 1000.0).alias("elapsed_seconds"), "elapsed_milli"))


def run_tpch_sweep_log(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write successful tagged TPC-H runs as the six-field ``;`` sweep log
    under ``output/log``; returns the rows, stored once under ``output/runs``."""
    rows = TableStore(spark, output).write(sweep_rows(_tagged(spark, folder)), "runs")
    runlog.write_log(rows, f"{output}/log", runlog.SWEEP_FIELDS)
    return rows


def tpch_sweep_log(spark: SparkSession, folder: str) -> DataFrame:
    return run_tpch_sweep_log(spark, folder, fresh_location(spark, "tpch_sweep_log"))


def timing_log_read(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the well-formed raw timing-log lines of both layouts."""
    return runlog.parse_lines(load_table(spark, folder, "timing_lines"))


def run_timing_log_roundtrip(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the phase log under ``output`` and read it back with the
    four-field rule."""
    return run_sentiment_phase_log(spark, folder, output)


def timing_log_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return run_timing_log_roundtrip(spark, folder, fresh_location(spark, "timing_log_roundtrip"))


def _log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.parse_lines(load_table(spark, folder, "timing_lines"))


def log_phase_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Mean phase seconds per implementation over all phase-log lines."""
    rows = _log_rows(spark, folder).where(F.col("file_name").endswith(runlog.PHASE_SUFFIX))
    return h.compare_implementations(rows)


def _log_means(spark: SparkSession, folder: str) -> DataFrame:
    rows = _log_rows(spark, folder).where(F.col("file_name").endswith(runlog.SWEEP_SUFFIX))
    runs = (rows.withColumn("query_number", h.query_number(F.col("query_index")).cast("int"))
            .where(F.col("query_number").isNotNull()))
    return h.query_means(runs, F.col("elapsed_seconds"))


def log_query_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean time per TPC-H query, scale schema and size over sweep-log lines."""
    return _log_means(spark, folder)


def log_scaling_series(spark: SparkSession, folder: str) -> DataFrame:
    """Log mean milliseconds in scale order from the sweep-log lines."""
    return h.scaling_series(_log_means(spark, folder))


# ------------------------------------------------------------------ DuckDB
# DuckDB statements for the reporting jobs over the same tables.

LATEST_CTE = (
    "latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY fetched_at DESC, "
    "(execution_status <> 'RUNNING') DESC) AS rn FROM query_history) WHERE rn = 1)")
TAGGED_CTE = (
    LATEST_CTE + ", tags AS (SELECT DISTINCT ON (query_id) query_id, suite, repetition, query_type, query_index, "
    "statement_no FROM run_tags), tagged AS (SELECT l.query_id, suite, repetition, query_type, query_index, "
    "statement_no, l.schema_name, l.warehouse_size, total_elapsed_time AS elapsed_milli FROM latest l JOIN tags t "
    "ON l.query_id = t.query_id WHERE execution_status = 'SUCCESS' AND user_name = 'BENCH_SVC')")
QUERY_HISTORY_LATEST_SQL = (f"WITH {LATEST_CTE} SELECT query_id, query_text, database_name, schema_name, user_name, "
                            "warehouse_name, warehouse_size, execution_status, error_code, error_message, start_time, "
                            "end_time, total_elapsed_time, compilation_time, bytes_scanned, rows_produced, fetched_at "
                            "FROM latest")
RUN_TAG_ORPHANS_SQL = (
    "SELECT DISTINCT query_id, 'tag_without_history' AS kind FROM run_tags WHERE query_id NOT IN "
    "(SELECT query_id FROM query_history) UNION ALL SELECT DISTINCT query_id, 'history_without_tag' FROM "
    "query_history WHERE user_name = 'BENCH_SVC' AND database_name = 'BENCH_DB' AND query_id NOT IN "
    "(SELECT query_id FROM run_tags)")
FAILED_QUERY_SUMMARY_SQL = (f"WITH {LATEST_CTE} SELECT user_name, execution_status, count(*) AS queries, "
                            "CAST(sum(total_elapsed_time) AS BIGINT) AS elapsed_milli FROM latest GROUP BY ALL")
SUCCESSFUL_RUNS_SQL = (f"WITH {LATEST_CTE} SELECT query_id, schema_name, warehouse_size, start_time, "
                       "total_elapsed_time / 1000.0 AS time_elapsed_in_seconds, total_elapsed_time AS "
                       "total_elapsed_time_milli FROM latest WHERE execution_status = 'SUCCESS' AND user_name = "
                       "'BENCH_SVC' AND query_id IN (SELECT query_id FROM run_tags) ORDER BY start_time DESC, query_id")
CONTENDED_RUNS_SQL = (
    f"WITH {LATEST_CTE}, spans AS (SELECT query_id, warehouse_name, start_time AS s, greatest(start_time, "
    "coalesce(end_time, fetched_at)) AS e FROM latest) SELECT l.query_id, any_value(t.suite) AS suite, "
    "any_value(l.warehouse_name) AS warehouse_name, any_value(total_elapsed_time) AS elapsed_milli, count(DISTINCT o.query_id) AS other_queries "
    "FROM latest l JOIN run_tags t USING (query_id) JOIN spans r USING (query_id) LEFT JOIN spans o ON o.warehouse_name = "
    "r.warehouse_name AND o.query_id <> r.query_id AND o.s < r.e AND r.s < o.e "
    "WHERE execution_status = 'SUCCESS' AND user_name = 'BENCH_SVC' GROUP BY l.query_id")
WAREHOUSE_UPTIME_SQL = (
    f"WITH {LATEST_CTE}, q AS (SELECT *, greatest(start_time, coalesce(end_time, fetched_at)) + INTERVAL 10 MINUTE AS stop "
    "FROM latest WHERE warehouse_name IS NOT NULL), o AS (SELECT *, max(stop) OVER (PARTITION BY warehouse_name, warehouse_size "
    "ORDER BY start_time, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM q), "
    "p AS (SELECT *, count(*) FILTER (before IS NULL OR before < start_time) OVER (PARTITION BY warehouse_name, warehouse_size "
    "ORDER BY start_time, query_id ROWS UNBOUNDED PRECEDING) AS period FROM o) SELECT warehouse_name, warehouse_size, "
    "min(start_time) AS up_from, max(stop) AS up_to, count(*) AS queries, count(*) FILTER (query_id IN (SELECT query_id FROM run_tags)) "
    "AS benchmark_queries, CAST(sum(total_elapsed_time) AS BIGINT) AS query_milli FROM p GROUP BY warehouse_name, warehouse_size, period")
_SERIES = "suite, query_type, query_index, statement_no, schema_name, warehouse_size"
_SIDE = f"OVER (PARTITION BY {_SERIES} ORDER BY start_time, query_id ROWS BETWEEN"
# of every split, the squared sums of both sides over their runs, in millionths
BENCHMARK_CHANGE_POINTS_SQL = (
    f"WITH {TAGGED_CTE}, r AS (SELECT tagged.*, start_time, CAST(elapsed_milli AS HUGEINT) AS x FROM tagged JOIN latest USING (query_id)), "
    f"s AS (SELECT *, count(*) {_SIDE} UNBOUNDED PRECEDING AND 1 PRECEDING) AS b, sum(x) {_SIDE} UNBOUNDED PRECEDING AND 1 PRECEDING) AS sb, "
    f"count(*) {_SIDE} CURRENT ROW AND UNBOUNDED FOLLOWING) AS a, sum(x) {_SIDE} CURRENT ROW AND UNBOUNDED FOLLOWING) AS sa, "
    f"var_pop(x) OVER (PARTITION BY {_SERIES}) * count(*) OVER (PARTITION BY {_SERIES}) AS around_mean FROM r) "
    f"SELECT {_SERIES}, start_time AS changed_at, b AS runs_before, a AS runs_after, sb / b AS mean_before, sa / a AS mean_after, "
    "CASE WHEN around_mean > 0 THEN b * a * (sb / b - sa / a) ** 2 / (a + b) / around_mean END AS explained FROM s WHERE b > 0 "
    f"QUALIFY row_number() OVER (PARTITION BY {_SERIES} ORDER BY (sb * sb * a + sa * sa * b) * 1000000 // (a * b) DESC, b) = 1")
TAG_RUNS_SQL = f"WITH {TAGGED_CTE} SELECT * FROM tagged"
PHASE_TOTALS_SQL = (f"WITH {TAGGED_CTE} SELECT repetition, query_type, count(*) AS statements, "
                    "CAST(sum(elapsed_milli) AS BIGINT) AS elapsed_milli, sum(elapsed_milli) / 1000.0 AS "
                    "elapsed_seconds FROM tagged WHERE suite = 'sentiment' GROUP BY ALL")
_PT = ("pt AS (SELECT repetition, query_type, sum(elapsed_milli) / 1000.0 AS elapsed_seconds FROM tagged "
       "WHERE suite = 'sentiment' GROUP BY ALL)")
PHASE_COMPARISON_SQL = (
    f"WITH {TAGGED_CTE}, {_PT} SELECT 'TRAIN' AS phase, avg(elapsed_seconds) FILTER (WHERE query_type = 'SQL_TRAIN') "
    "AS sql_seconds, avg(elapsed_seconds) FILTER (WHERE query_type = 'UDTF_TRAIN') AS udtf_seconds FROM pt "
    "UNION ALL SELECT 'PREDICT', avg(elapsed_seconds) FILTER (WHERE query_type = 'SQL_PREDICT'), "
    "avg(elapsed_seconds) FILTER (WHERE query_type = 'UDTF_PREDICT') FROM pt")
PHASE_STATEMENT_MEANS_SQL = (f"WITH {TAGGED_CTE} SELECT query_type, statement_no, count(*) AS runs, "
                             "avg(elapsed_milli) AS mean_milli, max(elapsed_milli) AS max_milli FROM tagged "
                             "WHERE suite = 'sentiment' GROUP BY ALL")
_TPCH = ("tr AS (SELECT *, CAST(CASE query_index WHEN 0 THEN 1 WHEN 1 THEN 5 WHEN 2 THEN 18 END AS INTEGER) "
         "AS query_number FROM tagged WHERE suite = 'tpch' AND query_index IN (0, 1, 2))")
TPCH_QUERY_MEANS_SQL = (f"WITH {TAGGED_CTE}, {_TPCH} SELECT query_number, schema_name, warehouse_size, "
                        "count(*) AS runs, avg(elapsed_milli / 1000.0) AS mean_seconds, avg(elapsed_milli) AS "
                        "mean_milli FROM tr GROUP BY ALL")
ELAPSED_PERCENTILES_SQL = (f"WITH {TAGGED_CTE}, {_TPCH} SELECT query_number, schema_name, warehouse_size, "
                           "count(*) AS runs, quantile_cont(elapsed_milli, 0.5) AS p50_milli, "
                           "quantile_cont(elapsed_milli, 0.95) AS p95_milli FROM tr GROUP BY ALL")
_SERIES = (
    "mk AS (SELECT *, CASE schema_name WHEN 'TPCH_SF1' THEN 1 WHEN 'TPCH_SF10' THEN 2 WHEN 'TPCH_SF100' THEN 3 "
    "WHEN 'TPCH_SF1000' THEN 4 END AS rk, CASE WHEN mean_milli > 0 THEN ln(mean_milli) END AS lnm FROM mq) "
    "SELECT query_number, warehouse_size, coalesce(list({'schema_name': schema_name, 'ln_mean_milli': lnm} ORDER BY rk) "
    "FILTER (WHERE rk IS NOT NULL), []) AS series, (SELECT max(lnm) FROM mk WHERE rk IS NOT NULL) AS max_ln_mean_milli "
    "FROM mk GROUP BY ALL")
TPCH_SCALING_SERIES_SQL = (f"WITH {TAGGED_CTE}, {_TPCH}, mq AS (SELECT query_number, schema_name, warehouse_size, "
                           f"avg(elapsed_milli) AS mean_milli FROM tr GROUP BY ALL), {_SERIES}")
SENTIMENT_PHASE_LOG_SQL = (f"WITH {TAGGED_CTE} SELECT repetition, query_type, sum(elapsed_milli) / 1000.0 AS "
                           "elapsed_seconds, CAST(sum(elapsed_milli) AS BIGINT) AS elapsed_milli FROM tagged "
                           "WHERE suite = 'sentiment' GROUP BY ALL")
TIMING_LOG_ROUNDTRIP_SQL = SENTIMENT_PHASE_LOG_SQL
TPCH_SWEEP_LOG_SQL = (f"WITH {TAGGED_CTE} SELECT query_id, query_index, schema_name, warehouse_size, "
                      "elapsed_milli / 1000.0 AS elapsed_seconds, elapsed_milli FROM tagged WHERE suite = 'tpch'")
_PARSED = (
    "s AS (SELECT file_name, line_no, list_transform(string_split(regexp_replace(line, '\\r+$', ''), ';'), "
    "lambda x: trim(x, ' ')) AS f, CASE WHEN suffix(file_name, '_sentiment_stats.csv') THEN 'phase' "
    "WHEN suffix(file_name, '_tpch_sweep.csv') THEN 'sweep' END AS kind FROM timing_lines), "
    "t AS (SELECT file_name, line_no, kind, "
    "CASE WHEN kind = 'sweep' THEN f[1] END AS query_id, "
    "CASE WHEN kind = 'phase' THEN coalesce(TRY_CAST(f[1] AS INTEGER), CASE WHEN TRY_CAST(f[1] AS DOUBLE) = "
    "floor(TRY_CAST(f[1] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(f[1] AS DOUBLE) AS INTEGER) END) END AS repetition, "
    "CASE WHEN kind = 'phase' THEN f[2] END AS query_type, "
    "CASE WHEN kind = 'sweep' THEN coalesce(TRY_CAST(f[2] AS INTEGER), CASE WHEN TRY_CAST(f[2] AS DOUBLE) = "
    "floor(TRY_CAST(f[2] AS DOUBLE)) THEN TRY_CAST(TRY_CAST(f[2] AS DOUBLE) AS INTEGER) END) END AS query_index, "
    "CASE WHEN kind = 'sweep' THEN f[3] END AS schema_name, CASE WHEN kind = 'sweep' THEN f[4] END AS warehouse_size, "
    "TRY_CAST(CASE WHEN kind = 'phase' THEN f[3] ELSE f[5] END AS DOUBLE) AS elapsed_seconds, "
    "CASE WHEN kind = 'phase' THEN f[4] ELSE f[6] END AS ms FROM s WHERE (kind = 'phase' AND len(f) = 4) "
    "OR (kind = 'sweep' AND len(f) = 6)), "
    "p AS (SELECT * EXCLUDE (ms), coalesce(TRY_CAST(ms AS BIGINT), CASE WHEN TRY_CAST(ms AS DOUBLE) = "
    "floor(TRY_CAST(ms AS DOUBLE)) THEN TRY_CAST(TRY_CAST(ms AS DOUBLE) AS BIGINT) END) AS elapsed_milli FROM t), "
    "parsed AS (SELECT * FROM p WHERE elapsed_seconds IS NOT NULL AND elapsed_milli IS NOT NULL AND "
    "CASE WHEN kind = 'phase' THEN repetition IS NOT NULL ELSE query_index IS NOT NULL END)")
TIMING_LOG_READ_SQL = (f"WITH {_PARSED} SELECT file_name, line_no, query_id, repetition, query_type, query_index, "
                       "schema_name, warehouse_size, elapsed_seconds, elapsed_milli FROM parsed")
LOG_PHASE_COMPARISON_SQL = (
    f"WITH {_PARSED}, pt AS (SELECT * FROM parsed WHERE kind = 'phase') SELECT 'TRAIN' AS phase, "
    "avg(elapsed_seconds) FILTER (WHERE query_type = 'SQL_TRAIN') AS sql_seconds, avg(elapsed_seconds) FILTER "
    "(WHERE query_type = 'UDTF_TRAIN') AS udtf_seconds FROM pt UNION ALL SELECT 'PREDICT', avg(elapsed_seconds) "
    "FILTER (WHERE query_type = 'SQL_PREDICT'), avg(elapsed_seconds) FILTER (WHERE query_type = 'UDTF_PREDICT') FROM pt")
_LOG_TR = ("tr AS (SELECT *, CAST(CASE query_index WHEN 0 THEN 1 WHEN 1 THEN 5 WHEN 2 THEN 18 END AS INTEGER) AS "
           "query_number FROM parsed WHERE kind = 'sweep' AND query_index IN (0, 1, 2))")
LOG_QUERY_MEANS_SQL = (f"WITH {_PARSED}, {_LOG_TR} SELECT query_number, schema_name, warehouse_size, count(*) AS runs, "
                       "avg(elapsed_seconds) AS mean_seconds, avg(elapsed_milli) AS mean_milli FROM tr GROUP BY ALL")
LOG_SCALING_SERIES_SQL = (f"WITH {_PARSED}, {_LOG_TR}, mq AS (SELECT query_number, schema_name, warehouse_size, "
                          f"avg(elapsed_milli) AS mean_milli FROM tr GROUP BY ALL), {_SERIES}")
HISTORY_HOURLY_SQL = (f"WITH {LATEST_CTE} SELECT date_trunc('hour', start_time) AS hour, warehouse_size, "
                      "count(*) AS queries, count(*) FILTER (WHERE starts_with(execution_status, 'FAILED')) AS failed, "
                      "avg(total_elapsed_time) AS mean_milli FROM latest WHERE execution_status <> 'RUNNING' "
                      "GROUP BY ALL")
TPCH_SIZE_SPEEDUP_SQL = (
    f"WITH {TAGGED_CTE}, {_TPCH}, mq AS (SELECT query_number, schema_name, warehouse_size, avg(elapsed_milli) AS "
    "mean_milli FROM tr GROUP BY ALL), k AS (SELECT *, CASE warehouse_size WHEN 'X-Small' THEN 1 WHEN 'Small' THEN 2 "
    "WHEN 'Medium' THEN 3 WHEN 'Large' THEN 4 END AS rk FROM mq), kk AS (SELECT * FROM k WHERE rk IS NOT NULL), "
    "b AS (SELECT query_number AS q, schema_name AS n, arg_min(warehouse_size, rk) AS baseline_size, arg_min(mean_milli, rk) "
    "AS base_milli FROM kk GROUP BY ALL) SELECT query_number, schema_name, warehouse_size, mean_milli, baseline_size, "
    "CASE WHEN rk IS NOT NULL THEN base_milli / nullif(mean_milli, 0) END AS speedup "
    "FROM k LEFT JOIN b ON query_number IS NOT DISTINCT FROM q AND schema_name IS NOT DISTINCT FROM n")
