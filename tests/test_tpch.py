import pytest

from tally.plans import tpch
from conftest import duck, duck_rows, same_bag, sf_dir, spark_rows


@pytest.mark.parametrize("sf", ["0.001", "0.01"])
def test_q1_matches_sql(spark, sf):
    got = spark_rows(tpch.tpch_q1(spark, sf_dir(sf)))
    want = duck_rows(duck(sf_dir(sf)), tpch.PRICING_SUMMARY_SQL)
    assert got == want
    assert len(got) >= 1


@pytest.mark.parametrize("start", ["1994-01-01", "1996-01-01"])
def test_q5_matches_sql(spark, start):
    folder = sf_dir("0.01")
    got = spark_rows(tpch.tpch_q5(spark, folder, start=start))
    want = duck_rows(duck(folder), tpch.local_supplier_volume_sql(start=start))
    assert got == want
    if start == "1996-01-01":
        assert len(got) > 0


@pytest.mark.parametrize("k", [3, 100])
def test_q18_matches_sql(spark, k):
    folder = sf_dir("0.01")
    got = spark_rows(tpch.tpch_q18(spark, folder, k=k))
    want = duck_rows(duck(folder), tpch.large_volume_customers_sql(k=k))
    assert got == want
    assert 0 < len(got) <= k


def test_q1_filter_reaches_scan(spark):
    plan = tpch.tpch_q1(spark, sf_dir("0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "l_shipdate" in plan
    assert "l_partkey" not in plan


def test_q18_on_odd_rows(spark):
    folder = sf_dir("0.01").replace("sf0.01", "odd")
    got = spark_rows(tpch.tpch_q18(spark, folder, min_quantity=100, k=1000))
    want = duck_rows(duck(folder), tpch.large_volume_customers_sql(min_quantity=100, k=1000))
    assert same_bag(got, want)


def test_stored_results_equal_the_queries(spark, scratch_dir):
    import os
    folder = sf_dir("0.01")
    out = os.path.join(scratch_dir, "tpch-stored")
    assert spark_rows(tpch.run_tpch_q1(spark, folder, out)) == spark_rows(tpch.tpch_q1(spark, folder))
    assert spark_rows(tpch.run_tpch_q5(spark, folder, out, start="1996-01-01")) == \
        spark_rows(tpch.tpch_q5(spark, folder, start="1996-01-01"))
    assert spark_rows(tpch.run_tpch_q18(spark, folder, out)) == spark_rows(tpch.tpch_q18(spark, folder))
    # A second run replaces the stored table instead of adding to it.
    assert len(spark_rows(tpch.run_tpch_q1(spark, folder, out))) == len(spark_rows(tpch.tpch_q1(spark, folder)))


@pytest.mark.parametrize("start", ["1994-01-01", "1996-01-01"])
def test_q1_q5_on_odd_rows(spark, start):
    folder = sf_dir("0.01").replace("sf0.01", "odd")
    assert same_bag(spark_rows(tpch.tpch_q1(spark, folder)), duck_rows(duck(folder), tpch.PRICING_SUMMARY_SQL))
    assert same_bag(spark_rows(tpch.tpch_q5(spark, folder, start=start)),
                    duck_rows(duck(folder), tpch.local_supplier_volume_sql(start=start)))
