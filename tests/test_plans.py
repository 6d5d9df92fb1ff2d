"""Physical-plan properties that matter at scale: DataFrame paths run no
Python, corpus-sized data never funnels through a single partition, and
filters and column pruning reach the Parquet scans."""

import pytest

from tally.operators import corpus
from tally.plans import classifier, corpus_queries as cq, reporting, tpch
from tally.sources.tables import read_reviews
from conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDTF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _unbounded_single_partition_inputs(plan: str) -> list[str]:
    """Children of single-partition exchanges that are not bounded by the
    number of tasks: a global partial aggregate sends one row per task, and
    an aggregate keyed by partition id one row per partition."""
    lines = plan.splitlines()
    children = [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    bounded = ("HashAggregate(keys=[], ", "HashAggregate(keys=[_part", "TakeOrderedAndProject")
    return [c for c in children if not any(b in c for b in bounded)]


@pytest.mark.parametrize("query", [classifier.nb_predict_log, classifier.nb_predict_linear,
                                   classifier.nb_predict_swapped, classifier.kfold_accuracy,
                                   cq.class_frequencies, cq.vocabulary_size, reporting.elapsed_percentiles],
                         ids=lambda q: q.__name__)
def test_dataframe_paths_run_no_python_and_no_single_partition(spark, query):
    plan = _final_plan(query(spark, sf_dir("0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert _unbounded_single_partition_inputs(plan) == []


def test_dense_ids_avoid_a_single_partition_window(spark):
    ids = corpus.assign_review_ids(read_reviews(spark, sf_dir("0.01")))
    plan = _final_plan(ids)
    assert "Window [row_number()" not in plan
    assert _unbounded_single_partition_inputs(plan) == []


def test_q5_filters_and_pruning_reach_scans(spark):
    plan = _plan(tpch.tpch_q5(spark, sf_dir("0.01")))
    assert "o_orderdate" in plan and "PushedFilters" in plan
    assert "EqualTo(r_name,ASIA)" in plan
    assert "l_shipdate" not in plan and "l_tax" not in plan


def test_label_filter_reaches_scan(spark):
    plan = _plan(cq.label_filter(spark, sf_dir("0.01")))
    assert "In(label, [0,4])" in plan or "In(label,[0,4])" in plan.replace(" ", "")


def test_history_reports_keep_query_text_out_of_shuffles(spark):
    plan = _plan(reporting.tag_runs(spark, sf_dir("0.01")))
    assert "query_text" not in plan
