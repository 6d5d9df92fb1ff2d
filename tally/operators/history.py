"""Query-history analytics: current snapshot per query, benchmark runs and
their tags, phase totals, per-query means, scaling series and percentiles.

The history arrives as repeated snapshots: a query may first appear as
``RUNNING`` and later with its final status, and identical rows may be
fetched twice. A query's current row is its snapshot with the greatest
``fetched_at``, a final status beating ``RUNNING`` on a tie. It is picked
with ``max_by`` in a hash aggregation, so a query with many snapshots is
reduced map-side instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.ranking import exact_percentiles, running_sums
from tally.session import cut_lineage

BENCH_USER = "BENCH_SVC"
BENCH_DATABASE = "BENCH_DB"
# TPC-H query numbers by the client's query index 0, 1, 2.
QUERY_NUMBERS = {0: 1, 1: 5, 2: 18}
# Scale schemas in scale order.
SCALE_SCHEMAS = ("TPCH_SF1", "TPCH_SF10", "TPCH_SF100", "TPCH_SF1000")
PHASES = ("TRAIN", "PREDICT")
# Compute sizes, smallest first, as the history spells them.
SIZE_ORDER = ("X-Small", "Small", "Medium", "Large")


def snapshot_order() -> Column:
    """Ordering of one query's snapshots: newest fetch, then final status."""
    return F.struct(F.col("fetched_at"), (F.col("execution_status") != "RUNNING").alias("final"))


def latest_snapshots(history: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``query_id``: its latest snapshot, restricted to
    ``columns`` (all columns by default). Choosing few columns keeps long
    query texts out of the shuffle."""
    wanted = [c for c in (columns or history.columns) if c != "query_id"]
    carried = list(dict.fromkeys([*wanted]))
    latest = (history.groupBy("query_id")
              .agg(F.max_by(F.struct(*carried), snapshot_order()).alias("_s")))
    return latest.select("query_id", *[F.col(f"_s.{c}").alias(c) for c in carried])


def _tagged_only(history: DataFrame, tags: DataFrame) -> DataFrame:
    """Snapshots of tagged queries, so that the rest of the history is dropped
    before snapshots are reduced."""
    return history.join(tags.select("query_id"), "query_id", "left_semi")


def successful_runs(history: DataFrame, tags: DataFrame, user: str = BENCH_USER) -> DataFrame:
    """Tagged queries whose latest snapshot succeeded for ``user``: query id,
    schema, compute size, start time and elapsed time in seconds and
    milliseconds, newest first."""
    latest = latest_snapshots(_tagged_only(history, tags), [
        "schema_name", "warehouse_size", "start_time", "total_elapsed_time", "execution_status", "user_name", "fetched_at"])
    ok = latest.where((F.col("execution_status") == "SUCCESS") & (F.col("user_name") == user))
    return (ok.select("query_id", "schema_name", "warehouse_size", "start_time",
                          (F.col("total_elapsed_time") / 1000.0).alias("time_elapsed_in_seconds"),
                          F.col("total_elapsed_time").alias("total_elapsed_time_milli"))
            .orderBy(F.col("start_time").desc(), F.col("query_id")))


def contended_runs(history: DataFrame, tags: DataFrame, user: str = BENCH_USER) -> DataFrame:
    """How many other queries ran on a successful tagged run's warehouse
    meanwhile: ``query_id, suite, warehouse_name, elapsed_milli,
    other_queries``.

    Two queries overlap if each starts before the other ends; a query without
    an end runs until it was fetched. Those that overlap a run are the ones that
    start before its end, without the ones that end by its start. Both numbers
    are read off running counts of all starts and ends in time order, so no
    pairs are formed and a busy warehouse spreads over many tasks."""
    latest = cut_lineage(latest_snapshots(history, [
        "warehouse_name", "start_time", "end_time", "fetched_at", "total_elapsed_time", "execution_status", "user_name"])
        .withColumn("end_time", F.greatest("start_time", F.coalesce("end_time", "fetched_at"))))
    runs = (latest.where((F.col("execution_status") == "SUCCESS") & (F.col("user_name") == user))
            .join(tags.select("query_id", "suite").dropDuplicates(["query_id"]), "query_id"))
    instant = F.col("start_time") == F.col("end_time")

    def at(time: str, turn: Column, starts: int, ends: int) -> Column:
        return F.struct(F.col(time).alias("time"), turn.alias("turn"), F.lit(starts).cast("long").alias("starts"), F.lit(ends).cast("long").alias("ends"))
    # turns at equal times: ends of runs, starts and ends, starts of instant runs, instant queries' ends, starts of runs
    events = latest.where("warehouse_name IS NOT NULL").select(
        F.lit(None).cast("string").alias("query_id"), "warehouse_name",
        F.inline(F.array(at("start_time", F.lit(1), 1, 0), at("end_time", F.when(instant, 3).otherwise(1), 0, 1))))
    looks = runs.where("warehouse_name IS NOT NULL").select(
        "query_id", "warehouse_name", F.inline(F.array(at("end_time", F.lit(0), 0, 0), at("start_time", F.when(instant, 2).otherwise(4), 0, 0))))
    counted = running_sums(events.union(looks), ["warehouse_name"], ["time", "turn"], ["starts", "ends"]).where("query_id IS NOT NULL")
    started, ended = (F.max(F.when(condition, F.col(c))) for condition, c in ((F.col("turn") == 0, "starts"), (F.col("turn") > 0, "ends")))
    overlapping = counted.groupBy("query_id").agg((started - ended).alias("overlapping"))
    return runs.join(overlapping, "query_id", "left").select(
        "query_id", "suite", "warehouse_name", F.col("total_elapsed_time").alias("elapsed_milli"),
        F.coalesce(F.col("overlapping") - F.when(instant, 0).otherwise(1), F.lit(0)).cast("long").alias("other_queries"))


def warehouse_uptime(history: DataFrame, tags: DataFrame, idle_minutes: int = 10) -> DataFrame:
    """When each warehouse was up, which is what costs money: it runs while a
    query does and for ``idle_minutes`` after. A row per warehouse (name and
    size) and unbroken period: ``up_from, up_to, queries, benchmark_queries``
    (tagged ones) and ``query_milli``, their summed time.

    A period begins with the query that finds nothing active. The number of
    active queries and the number of the period are running sums over all starts
    and stops, so a busy warehouse spreads over many tasks."""
    warehouse = ["warehouse_name", "warehouse_size"]
    latest = latest_snapshots(history, [*warehouse, "start_time", "end_time", "fetched_at", "total_elapsed_time", "execution_status"])
    tagged = tags.select("query_id", F.lit(1).alias("tagged")).dropDuplicates(["query_id"])
    stop = F.greatest("start_time", F.coalesce("end_time", "fetched_at")) + F.make_dt_interval(mins=F.lit(idle_minutes))

    def event(time: Column, turn: int, active: int, **counted: Column | int) -> Column:
        numbers = {"turn": turn, "active": active, **counted}
        return F.struct(time.alias("time"), *[(v if isinstance(v, Column) else F.lit(v)).cast("long").alias(k) for k, v in numbers.items()])
    events = latest.where("warehouse_name IS NOT NULL").join(tagged, "query_id", "left").select(*warehouse, F.inline(F.array(
        event(F.col("start_time"), 0, 1, queries=1, benchmark_queries=F.coalesce("tagged", F.lit(0)), query_milli=F.col("total_elapsed_time")),
        event(stop, 1, -1, queries=0, benchmark_queries=0, query_milli=0))))
    active = running_sums(events, warehouse, ["time", "turn"], ["active"])
    begins = (F.col("turn") == 0) & (F.col("active") == 1)
    periods = running_sums(active.select("*", begins.cast("long").alias("period"), (~begins).alias("later")),
                           warehouse, ["time", "turn", "later"], ["period"])
    return periods.groupBy(*warehouse, "period").agg(
        F.min("time").alias("up_from"), F.max("time").alias("up_to"),
        *[F.sum(c).alias(c) for c in ("queries", "benchmark_queries", "query_milli")]).drop("period")


def tag_runs(history: DataFrame, tags: DataFrame, user: str = BENCH_USER) -> DataFrame:
    """Each successful tagged run with what produced it: ``query_id, suite,
    repetition, query_type, query_index, statement_no, schema_name,
    warehouse_size, elapsed_milli`` (schema and size from the history)."""
    return _started_runs(history, tags, user).drop("start_time")


def _started_runs(history: DataFrame, tags: DataFrame, user: str) -> DataFrame:
    latest = latest_snapshots(_tagged_only(history, tags), [
        "schema_name", "warehouse_size", "start_time", "total_elapsed_time", "execution_status", "user_name", "fetched_at"])
    ok = latest.where((F.col("execution_status") == "SUCCESS") & (F.col("user_name") == user))
    tag_once = (tags.select("query_id", "suite", "repetition", "query_type", "query_index", "statement_no")
                .dropDuplicates(["query_id"]))
    return ok.join(tag_once, "query_id").select(
        "query_id", "suite", "repetition", "query_type", "query_index", "statement_no",
        "schema_name", "warehouse_size", F.col("total_elapsed_time").alias("elapsed_milli"), "start_time")


def benchmark_change_points(history: DataFrame, tags: DataFrame, user: str = BENCH_USER) -> DataFrame:
    """When each benchmark became faster or slower. The successful runs of one
    statement on one scale and compute size form a series in order of start. A
    row per series of two or more runs gives the split into earlier and later
    runs whose times differ least from their side's mean (of equal ones the
    earliest): ``changed_at`` (the first later run's start), ``runs_before,
    runs_after, mean_before, mean_after`` and ``explained``, the share of the
    squared differences that the split removes (null if all times are equal).

    Every split is judged by running sums alone, so a long series spreads over
    many tasks. With n runs of total time T, of which b runs of total time B
    come before, a split removes (n*B - b*T)^2 / (n*b*(n-b)); this is compared
    in whole numbers and a remainder, so equal splits are equal."""
    series = ["suite", "query_type", "query_index", "statement_no", "schema_name", "warehouse_size"]
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    runs = _started_runs(history, tags, user).select(
        *series, "query_id", "start_time", "elapsed_milli", F.lit(1).cast("long").alias("runs"), F.col("elapsed_milli").alias("milli"))
    summed = running_sums(runs, series, ["start_time", "query_id"], ["runs", "milli"])
    whole = summed.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n"), F.sum("elapsed_milli").alias("total"),
        F.sum((exact("elapsed_milli") * exact("elapsed_milli")).cast("decimal(38,0)")).alias("squares")).where("n > 1")
    splits = summed.where("runs > 1").select(  # a split before each run but the first
        *[F.col(c).alias(f"_{c}") for c in series], "start_time", (F.col("runs") - 1).alias("before"),
        (F.col("milli") - F.col("elapsed_milli")).alias("milli_before"))
    splits = splits.join(whole, [whole[c].eqNullSafe(splits[f"_{c}"]) for c in series])
    apart = (exact("n") * exact("milli_before") - exact("before") * exact("total")).cast("decimal(19,0)")
    splits = (splits.withColumn("removed", (apart * apart).cast("decimal(38,0)"))
              .withColumn("sides", (F.col("before") * (F.col("n") - F.col("before"))).cast("decimal(19,0)"))
              .withColumn("rest", F.col("removed") % F.col("sides")))
    order = F.struct(((F.col("removed") - F.col("rest")) / F.col("sides")).alias("whole"), (F.col("rest") / F.col("sides")).alias("part"),
                     (-F.col("before")).alias("earliest"))
    best = splits.groupBy(*series).agg(F.max_by(F.struct(
        "start_time", "before", "milli_before", "n", "total", "squares", "removed", "sides"), order).alias("s")).select(*series, "s.*")
    around_mean = exact("n") * F.col("squares") - exact("total") * exact("total")
    return best.select(
        *series, F.col("start_time").alias("changed_at"), F.col("before").alias("runs_before"), (F.col("n") - F.col("before")).alias("runs_after"),
        (F.col("milli_before") / F.col("before")).alias("mean_before"),
        ((F.col("total") - F.col("milli_before")) / (F.col("n") - F.col("before"))).alias("mean_after"),
        F.try_divide(F.col("removed").cast("double"), F.col("sides").cast("double") * around_mean.cast("double")).alias("explained"))


def phase_totals(tagged: DataFrame) -> DataFrame:
    """Statement count and summed time per repetition and classifier phase."""
    return (tagged.where(F.col("suite") == "sentiment")
            .groupBy("repetition", "query_type")
            .agg(F.count(F.lit(1)).alias("statements"),
                 F.sum("elapsed_milli").cast("long").alias("elapsed_milli"))
            .withColumn("elapsed_seconds", F.col("elapsed_milli") / 1000.0))


def compare_implementations(rows: DataFrame, seconds: str = "elapsed_seconds") -> DataFrame:
    """Two rows, phase ``TRAIN`` and ``PREDICT``: the mean of ``seconds``
    over rows of ``SQL_<phase>`` and over ``UDTF_<phase>`` (null when a
    phase has no rows), computed in one aggregation."""
    aggs = []
    for phase in PHASES:
        for impl in ("SQL", "UDTF"):
            aggs.append(F.avg(F.when(F.col("query_type") == f"{impl}_{phase}", F.col(seconds)))
                        .alias(f"{impl}_{phase}"))
    means = rows.agg(*aggs)
    return means.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("phase"), F.col(f"SQL_{p}").alias("sql_seconds"),
                 F.col(f"UDTF_{p}").alias("udtf_seconds")) for p in PHASES])))


def query_number(index: Column) -> Column:
    """TPC-H query number of a client query index (null for other indexes)."""
    pairs = []
    for k, v in QUERY_NUMBERS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), index)


def tpch_runs(tagged: DataFrame) -> DataFrame:
    """Tagged TPC-H runs with ``query_number``; other indexes drop."""
    return (tagged.where(F.col("suite") == "tpch")
            .withColumn("query_number", query_number(F.col("query_index")).cast("int"))
            .where(F.col("query_number").isNotNull()))


def query_means(runs: DataFrame, seconds: Column | None = None) -> DataFrame:
    """Per (query_number, schema_name, warehouse_size): ``runs``,
    ``mean_seconds`` and ``mean_milli``."""
    secs = seconds if seconds is not None else F.col("elapsed_milli") / 1000.0
    return (runs.groupBy("query_number", "schema_name", "warehouse_size")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg(secs).alias("mean_seconds"),
                 F.avg("elapsed_milli").alias("mean_milli")))


def scaling_series(means: DataFrame) -> DataFrame:
    """Per (query_number, warehouse_size): ``series``, the natural log of
    mean milliseconds per scale schema in scale order (absent cells and
    other schemas skipped, null where the mean is 0), and
    ``max_ln_mean_milli`` over all rows. Each group holds at most one entry
    per scale schema; one measured on other schemas only has an empty series."""
    order = F.array(*[F.lit(s) for s in SCALE_SCHEMAS])
    known = (means.withColumn("_rank", F.array_position(order, F.col("schema_name")))
             .withColumn("ln_mean_milli",
                         F.when((F.col("_rank") > 0) & (F.col("mean_milli") > 0), F.log(F.col("mean_milli")))))
    top = known.agg(F.max("ln_mean_milli")).scalar()
    series = (known.groupBy("query_number", "warehouse_size")
              .agg(F.array_sort(F.collect_list(F.when(F.col("_rank") > 0, F.struct("_rank", "schema_name", "ln_mean_milli")))).alias("_s")))
    return series.select(
        "query_number", "warehouse_size",
        F.transform("_s", lambda e: F.struct(e["schema_name"].alias("schema_name"),
                                              e["ln_mean_milli"].alias("ln_mean_milli"))).alias("series"),
        top.alias("max_ln_mean_milli"))


def elapsed_percentiles(runs: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of ``elapsed_milli`` per TPC-H
    query, scale schema and compute size."""
    return exact_percentiles(runs, ["query_number", "schema_name", "warehouse_size"], "elapsed_milli",
                             {"p50_milli": 0.5, "p95_milli": 0.95})


def approx_elapsed_percentiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of elapsed time per compute
    size over queries whose latest snapshot succeeded, from mergeable
    per-task sketches (rank error about ``n / accuracy``)."""
    latest = latest_snapshots(history, ["warehouse_size", "total_elapsed_time", "execution_status", "fetched_at"])
    ok = latest.where(F.col("execution_status") == "SUCCESS")
    pct = F.percentile_approx("total_elapsed_time", [0.5, 0.95], accuracy)
    return (ok.groupBy("warehouse_size")
            .agg(F.count(F.lit(1)).alias("queries"), pct.alias("_p"))
            .select("warehouse_size", "queries", F.col("_p")[0].cast("long").alias("p50_milli"),
                    F.col("_p")[1].cast("long").alias("p95_milli")))


def statement_means(tagged: DataFrame) -> DataFrame:
    """Per classifier phase and statement: runs, mean and largest time."""
    return (tagged.where(F.col("suite") == "sentiment")
            .groupBy("query_type", "statement_no")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg("elapsed_milli").alias("mean_milli"),
                 F.max("elapsed_milli").cast("long").alias("max_milli")))


def status_summary(history: DataFrame) -> DataFrame:
    """Queries and summed elapsed time per user and latest status."""
    latest = latest_snapshots(history, ["user_name", "execution_status", "total_elapsed_time", "fetched_at"])
    return (latest.groupBy("user_name", "execution_status")
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.sum("total_elapsed_time").cast("long").alias("elapsed_milli")))


def tag_orphans(history: DataFrame, tags: DataFrame, user: str = BENCH_USER,
                database: str = BENCH_DATABASE) -> DataFrame:
    """Ids tagged but absent from the history (``tag_without_history``) and
    benchmark queries of the history that no tag covers
    (``history_without_tag``)."""
    tag_ids = tags.select("query_id").distinct()
    hist_ids = history.select("query_id").distinct()
    bench_ids = (history.where((F.col("user_name") == user) & (F.col("database_name") == database))
                 .select("query_id").distinct())
    missing = tag_ids.join(hist_ids, "query_id", "left_anti").withColumn("kind", F.lit("tag_without_history"))
    untagged = bench_ids.join(tag_ids, "query_id", "left_anti").withColumn("kind", F.lit("history_without_tag"))
    return missing.unionByName(untagged)


def size_speedup(means: DataFrame) -> DataFrame:
    """Per TPC-H query, scale schema and compute size: the mean time, the
    smallest size with a mean for that query and scale (``baseline_size``)
    and ``speedup`` = the baseline's mean / this size's mean (null when the
    mean is 0). Other and unknown sizes are kept, with a null speedup."""
    order = F.array(*[F.lit(s) for s in SIZE_ORDER])
    known = means.withColumn("_rank", F.array_position(order, F.col("warehouse_size")))
    base = (known.where(F.col("_rank") > 0).groupBy("query_number", "schema_name")
            .agg(F.min_by(F.struct("warehouse_size", "mean_milli"), F.col("_rank")).alias("_b")))
    base = base.select(F.col("query_number").alias("_q"), F.col("schema_name").alias("_n"), "_b")
    same = F.col("query_number").eqNullSafe(F.col("_q")) & F.col("schema_name").eqNullSafe(F.col("_n"))
    joined = known.join(base, same, "left")
    return joined.select("query_number", "schema_name", "warehouse_size", "mean_milli",
                         F.col("_b.warehouse_size").alias("baseline_size"),
                         F.try_divide(F.col("_b.mean_milli"),
                                      F.when((F.col("_rank") > 0) & (F.col("mean_milli") != 0), F.col("mean_milli")))
                         .alias("speedup"))
