"""Run one job from the command line.

    spark-submit --py-files tally.zip tally/__main__.py JOB TABLES [OUTPUT]
    python -m tally JOB TABLES [OUTPUT]

``TABLES`` is a folder of Parquet tables (``<TABLES>/<table>.parquet``).
Jobs that store tables write them under ``OUTPUT``; jobs that only compute a
result store it under ``OUTPUT/result`` when ``OUTPUT`` is given and print
its first rows otherwise. ``python -m tally --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tally.plans import benchmarks, classifier, corpus_queries, feed_jobs, model_jobs, reporting, sentiment_jobs, tpch
from tally.session import build_session
from tally.sources.store import TableStore
from tally.streaming import feed_streams, history_streams, version_history

# Jobs that take (spark, tables, output) and store their own tables.
STORING_JOBS = {
    "sql_sentiment_train": sentiment_jobs.run_sql_sentiment_train,
    "sql_sentiment_predict": sentiment_jobs.run_sql_sentiment_predict,
    "sql_sentiment_accuracy": sentiment_jobs.run_sql_sentiment_accuracy,
    "udtf_sentiment_train": lambda s, t, o: sentiment_jobs.run_udtf_sentiment_train(s, t, o)[0],
    "udtf_sentiment_predict": sentiment_jobs.run_udtf_sentiment_predict,
    "udtf_sentiment_accuracy": sentiment_jobs.run_udtf_sentiment_accuracy,
    "variant_sentiment_run": sentiment_jobs.run_variant_sentiment,
    "sentiment_log_run": sentiment_jobs.run_sentiment_log,
    "logistic_sentiment_run": sentiment_jobs.run_logistic_sentiment,
    "model_tuning": model_jobs.run_model_tuning,
    "model_release_gate": model_jobs.run_model_release_gate,
    "model_csv_single_file": lambda s, t, o: classifier.run_model_csv_single_file(s, t, f"{o}/model_csv"),
    "model_refresh_from_feed": feed_jobs.run_model_refresh,
    "review_quality_check": corpus_queries.run_review_quality_check,
    "review_variant_load": corpus_queries.run_review_variant_load,
    "sentiment_phase_log": reporting.run_sentiment_phase_log,
    "tpch_sweep_log": reporting.run_tpch_sweep_log,
    "sentiment_benchmark": benchmarks.run_sentiment_benchmark,
    "tpch_benchmark_sweep": lambda s, t, o: benchmarks.run_tpch_sweep(s, {benchmarks.scale_name(t): t}, o),
    "model_csv_roundtrip": lambda s, t, o: classifier.run_model_csv_roundtrip(s, t, f"{o}/model_csv"),
    "materialize_table": lambda s, t, o: corpus_queries.run_materialize_table(s, t, location=o),
    "timing_log_roundtrip": reporting.run_timing_log_roundtrip,
    "tpch_q1": tpch.run_tpch_q1,
    "tpch_q5": tpch.run_tpch_q5,
    "tpch_q18": tpch.run_tpch_q18,
    "review_feed_parse": lambda s, t, o: feed_streams.run_review_feed_parse(s, f"{t}/review_feed.parquet*", o),
    "review_feed_upsert": lambda s, t, o: feed_streams.run_review_feed_upsert(s, f"{t}/review_feed.parquet*", o),
    "review_feed_score_stream": lambda s, t, o: feed_streams.run_review_feed_score_stream(
        s, t, f"{t}/review_feed.parquet*", o),
    "review_feed_word_counts": lambda s, t, o: feed_streams.run_review_feed_word_counts(
        s, f"{t}/review_feed.parquet*", o),
    "review_version_history": lambda s, t, o: version_history.run_review_version_history(
        s, f"{t}/review_feed.parquet*", o),
    "feed_arrivals_hourly": lambda s, t, o: feed_streams.run_feed_arrivals_hourly(s, f"{t}/review_feed.parquet*", o),
    "feed_event_time_windows": lambda s, t, o: feed_streams.run_feed_event_time_windows(
        s, f"{t}/review_feed.parquet*", o),
    "query_history_latest": lambda s, t, o: history_streams.run_query_history_latest(
        s, f"{t}/query_history.parquet*", o),
    "history_hourly_stream": lambda s, t, o: history_streams.run_history_hourly_stream(
        s, f"{t}/query_history.parquet*", o),
    "history_watermark_windows": lambda s, t, o: history_streams.run_history_watermark_windows(
        s, f"{t}/query_history.parquet*", o),
}

# Jobs that take (spark, tables) and return a result.
RESULT_JOBS = {
    name: getattr(module, name)
    for module, names in (
        (corpus_queries, ("tokenize_word", "tokenize_alpha", "clean_string", "label_filter", "prepare_corpus",
                          "bag_of_words", "class_frequencies", "token_stream", "assign_ids", "vocabulary_size",
                          "approx_vocabulary_size", "approx_top_words", "corpus_profile", "review_dedup",
                          "duplicate_texts")),
        (classifier, ("nb_likelihoods", "nb_priors", "nb_model", "nb_token_likelihoods", "nb_doc_likelihoods",
                      "nb_predict_linear", "nb_predict_swapped", "nb_predict_log", "nb_accuracy",
                      "rule_disagreement", "confusion_counts", "top_class_words", "underflow_report",
                      "kfold_accuracy", "business_sentiment", "class_report", "rule_accuracy_by_length")),
        (feed_jobs, ("variant_extract",)),
        (model_jobs, ("model_drift_weekly", "business_complaints")),
        (reporting, ("run_tag_orphans", "failed_query_summary", "successful_runs", "tag_runs", "contended_runs", "warehouse_uptime",
                     "benchmark_change_points",
                     "phase_totals",
                     "phase_comparison", "phase_statement_means", "tpch_query_means", "tpch_scaling_series",
                     "tpch_size_speedup", "elapsed_percentiles", "approx_elapsed_percentiles", "timing_log_read",
                     "log_phase_comparison", "log_query_means", "log_scaling_series")),
    )
    for name in names
}


def run(spark: SparkSession, job: str, tables: str, output: str | None):
    """Run ``job`` on the tables folder; returns its result DataFrame."""
    if job in STORING_JOBS:
        if not output:
            raise SystemExit(f"{job} stores tables: give an output folder")
        return STORING_JOBS[job](spark, tables, output)
    if job in RESULT_JOBS:
        result = RESULT_JOBS[job](spark, tables)
        if output:
            return TableStore(spark, output).write(result, "result")
        return result
    raise SystemExit(f"unknown job {job!r}; see --list")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tally", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="name the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*STORING_JOBS, *RESULT_JOBS])))
        return
    if not args.tables:
        parser.error("give the folder of tables")
    spark = build_session(app_name=f"tally-{args.job}")
    result = run(spark, args.job, args.tables, args.output)
    result.show(20, truncate=False)


if __name__ == "__main__":
    sys.exit(main())
