"""TPC-H queries 1, 5 and 18 as DataFrame plans.

Money, discount, tax and quantity columns carry two decimals (the TPC-H
column type is ``decimal(15,2)``), so each row's values are computed exactly
as integers of hundredths in long arithmetic, and sums are exact and do not
depend on how rows are split among tasks; only the final sums become
doubles. Averages are those exact sums divided by the non-null count.

Each query's date bounds are literals after constant folding, so they reach
the Parquet scan as pushed filters, and each scan reads only the columns the
query uses.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.store import TableStore
from tally.sources.tables import load_table

def _day_after(day: str | dt.date) -> dt.datetime:
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return dt.datetime.combine(d + dt.timedelta(days=1), dt.time())


def _start_of(day: str | dt.date) -> dt.datetime:
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return dt.datetime.combine(d, dt.time())


def _hundredths(name: str) -> Column:
    """A two-decimal column as an exact count of hundredths."""
    return F.round(F.col(name) * 100).cast("long")


# Row values are split at this power of ten so that both parts can be
# summed as longs over any number of rows without overflow.
_SPLIT = 10 ** 6


def _wide_sum(units: Column, scale: int) -> Column:
    """Exact sum of integer ``units`` of ``10**-scale``, as a double.

    Each row's value is split into a high part (``units // 10**6``) and a
    low part (the remainder); both are summed as longs, which stays in
    generated code and cannot overflow for any realistic table, and the
    parts are recombined once per group as a decimal before the single
    rounding to double."""
    high = F.floor(units / F.lit(_SPLIT)).cast("long")
    low = units - high * F.lit(_SPLIT)
    total = (F.sum(high).cast("decimal(38,0)") * F.lit(_SPLIT) + F.sum(low).cast("decimal(38,0)"))
    return (total / F.lit(10 ** scale)).cast("double")


def pricing_summary(lineitem: DataFrame, as_of: str = "1998-12-01", days: int = 90) -> DataFrame:
    """Q1: per return flag and line status, quantities, prices, charges and
    counts of line items shipped on or before ``as_of - days``.

    Prices, discounts and taxes carry two decimals, so each row's
    discounted price and charge are computed exactly as integers
    (hundredths times percentages) in long arithmetic, which stays inside
    generated code and is several times cheaper than decimal arithmetic;
    only the sums are decimals."""
    last_day = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    qty, price = _hundredths("l_quantity"), _hundredths("l_extendedprice")
    disc, tax = _hundredths("l_discount"), _hundredths("l_tax")
    disc_price = price * (F.lit(100) - disc)
    charge = disc_price * (F.lit(100) + tax)

    def mean(units: Column, name: str) -> Column:
        return F.try_divide(_wide_sum(units, 2), F.count(name).cast("double"))

    return (lineitem
            .where(F.col("l_shipdate") < F.lit(_day_after(last_day)).cast("timestamp_ntz"))
            .groupBy("l_returnflag", "l_linestatus")
            .agg(_wide_sum(qty, 2).alias("sum_qty"),
                 _wide_sum(price, 2).alias("sum_base_price"),
                 _wide_sum(disc_price, 4).alias("sum_disc_price"),
                 _wide_sum(charge, 6).alias("sum_charge"),
                 mean(qty, "l_quantity").alias("avg_qty"),
                 mean(price, "l_extendedprice").alias("avg_price"),
                 mean(disc, "l_discount").alias("avg_disc"),
                 F.count(F.lit(1)).alias("count_order"))
            .orderBy("l_returnflag", "l_linestatus"))


def local_supplier_volume(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                          supplier: DataFrame, nation: DataFrame, region: DataFrame,
                          region_name: str = "ASIA", start: str = "1994-01-01") -> DataFrame:
    """Q5: revenue per nation of ``region_name`` for orders placed in the
    year from ``start``, counting only lines whose supplier is in the
    customer's nation.

    The region filter shrinks nation to a handful of rows first; customers
    and suppliers are cut to those nations before they meet the two large
    tables, and the date filter reaches the orders scan.
    """
    begin = _start_of(start)
    leap_day = (begin.month, begin.day) == (2, 29)
    end = begin.replace(year=begin.year + 1, day=28 if leap_day else begin.day)
    nations = (nation.join(region.where(F.col("r_name") == region_name),
                           F.col("n_regionkey") == F.col("r_regionkey"))
               .select("n_nationkey", "n_name"))
    customers = (customer.join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
                 .select("c_custkey", "c_nationkey", "n_name"))
    suppliers = (supplier.join(nations.select("n_nationkey"),
                               F.col("s_nationkey") == F.col("n_nationkey"))
                 .select("s_suppkey", "s_nationkey"))
    placed = (orders
              .where((F.col("o_orderdate") >= F.lit(begin).cast("timestamp_ntz"))
                     & (F.col("o_orderdate") < F.lit(end).cast("timestamp_ntz")))
              .join(customers, F.col("o_custkey") == F.col("c_custkey"))
              .select("o_orderkey", "c_nationkey", "n_name"))
    lines = (lineitem.select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount")
             .join(placed, F.col("l_orderkey") == F.col("o_orderkey"))
             .join(suppliers, (F.col("l_suppkey") == F.col("s_suppkey"))
                   & (F.col("c_nationkey") == F.col("s_nationkey"))))
    revenue = _hundredths("l_extendedprice") * (F.lit(100) - _hundredths("l_discount"))
    return (lines.groupBy("n_name")
            .agg(_wide_sum(revenue, 4).alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("n_name")))


def large_volume_customers(customer: DataFrame, orders: DataFrame, lineitem: DataFrame,
                           min_quantity: float = 300, k: int = 100) -> DataFrame:
    """Q18: orders whose line quantities sum above ``min_quantity``, with
    their customer, top ``k`` by total price then order date.

    The per-order quantity sum that decides which orders qualify is the same
    sum the report shows (order and customer keys are unique), so lineitem
    is scanned and aggregated once; the aggregate is a partial-then-final
    hash aggregation, so no order's lines are gathered into one task.
    """
    per_order = (lineitem.groupBy("l_orderkey")
                 .agg(F.sum(_hundredths("l_quantity")).alias("qty"))
                 .where(F.col("qty") > F.lit(math.floor(min_quantity * 100))))
    rows = (orders.join(per_order, F.col("o_orderkey") == F.col("l_orderkey"))
            .join(customer, F.col("o_custkey") == F.col("c_custkey"))
            .select("c_name", "c_custkey", "o_orderkey",
                    F.col("o_orderdate").cast("date").alias("o_orderdate"),
                    "o_totalprice",
                    (F.col("qty") / F.lit(100.0)).alias("total_quantity")))
    return (rows.orderBy(F.col("o_totalprice").desc(), F.col("o_orderdate"), F.col("o_orderkey"))
            .limit(k))


def tpch_q1(spark: SparkSession, folder: str) -> DataFrame:
    """Q1 over the ``lineitem`` table of ``folder`` with the standard parameters."""
    return pricing_summary(load_table(spark, folder, "lineitem"))


def tpch_q5(spark: SparkSession, folder: str, region_name: str = "ASIA",
            start: str = "1994-01-01") -> DataFrame:
    """Q5 over the six tables of ``folder``."""
    t = {n: load_table(spark, folder, n)
         for n in ("customer", "orders", "lineitem", "supplier", "nation", "region")}
    return local_supplier_volume(t["customer"], t["orders"], t["lineitem"], t["supplier"],
                                 t["nation"], t["region"], region_name, start)


def tpch_q18(spark: SparkSession, folder: str, min_quantity: float = 300, k: int = 100) -> DataFrame:
    """Q18 over the customer, orders and lineitem tables of ``folder``."""
    return large_volume_customers(load_table(spark, folder, "customer"),
                                  load_table(spark, folder, "orders"),
                                  load_table(spark, folder, "lineitem"), min_quantity, k)



def _stored(spark: SparkSession, df: DataFrame, output: str, name: str, *order: Column) -> DataFrame:
    """Store a result under ``output`` as table ``name``, replacing an
    earlier one, and return it read back in the query's order."""
    return TableStore(spark, output).write(df, name).orderBy(*order)


def run_tpch_q1(spark: SparkSession, folder: str, output: str, as_of: str = "1998-12-01",
                days: int = 90) -> DataFrame:
    """Q1 over ``folder``, stored under ``output``."""
    result = pricing_summary(load_table(spark, folder, "lineitem"), as_of, days)
    return _stored(spark, result, output, "tpch_q1", F.col("l_returnflag"), F.col("l_linestatus"))


def run_tpch_q5(spark: SparkSession, folder: str, output: str, region_name: str = "ASIA",
                start: str = "1994-01-01") -> DataFrame:
    """Q5 over ``folder``, stored under ``output``."""
    return _stored(spark, tpch_q5(spark, folder, region_name, start), output, "tpch_q5",
                   F.col("revenue").desc(), F.col("n_name"))


def run_tpch_q18(spark: SparkSession, folder: str, output: str, min_quantity: float = 300,
                 k: int = 100) -> DataFrame:
    """Q18 over ``folder``, stored under ``output``."""
    return _stored(spark, tpch_q18(spark, folder, min_quantity, k), output, "tpch_q18",
                   F.col("o_totalprice").desc(), F.col("o_orderdate"), F.col("o_orderkey"))

# DuckDB statements that state each query's answer independently of the
# DataFrame plans above; the tests run them over the same tables.
PRICING_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus,
       CAST(SUM(CAST(l_quantity AS DECIMAL(15,2))) AS DOUBLE) AS sum_qty,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(15,2))) AS DOUBLE) AS sum_base_price,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(15,2))
                * (1 - CAST(l_discount AS DECIMAL(15,2)))) AS DOUBLE) AS sum_disc_price,
       CAST(SUM(CAST(CAST(l_extendedprice AS DECIMAL(15,2))
                * (1 - CAST(l_discount AS DECIMAL(15,2))) AS DECIMAL(38,6))
                * (1 + CAST(l_tax AS DECIMAL(15,2)))) AS DOUBLE) AS sum_charge,
       CAST(SUM(CAST(l_quantity AS DECIMAL(15,2))) AS DOUBLE) / COUNT(l_quantity) AS avg_qty,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(15,2))) AS DOUBLE) / COUNT(l_extendedprice) AS avg_price,
       CAST(SUM(CAST(l_discount AS DECIMAL(15,2))) AS DOUBLE) / COUNT(l_discount) AS avg_disc,
       COUNT(*) AS count_order
FROM lineitem
WHERE CAST(l_shipdate AS DATE) <= DATE '1998-09-02'
GROUP BY l_returnflag, l_linestatus
ORDER BY l_returnflag, l_linestatus
"""

LOCAL_SUPPLIER_VOLUME_SQL = """
SELECT n_name,
       CAST(SUM(CAST(l_extendedprice AS DECIMAL(15,2))
                * (1 - CAST(l_discount AS DECIMAL(15,2)))) AS DOUBLE) AS revenue
FROM customer, orders, lineitem, supplier, nation, region
WHERE c_custkey = o_custkey AND l_orderkey = o_orderkey AND l_suppkey = s_suppkey
  AND c_nationkey = s_nationkey AND s_nationkey = n_nationkey
  AND n_regionkey = r_regionkey AND r_name = '{region}'
  AND o_orderdate >= DATE '{start}' AND o_orderdate < DATE '{start}' + INTERVAL 1 YEAR
GROUP BY n_name
ORDER BY revenue DESC, n_name
"""

LARGE_VOLUME_CUSTOMERS_SQL = """
SELECT c_name, c_custkey, o_orderkey, CAST(o_orderdate AS DATE) AS o_orderdate, o_totalprice,
       CAST(SUM(CAST(l_quantity AS DECIMAL(15,2))) AS DOUBLE) AS total_quantity
FROM customer, orders, lineitem
WHERE o_orderkey IN (SELECT l_orderkey FROM lineitem GROUP BY l_orderkey
                     HAVING SUM(l_quantity) > {min_quantity})
  AND c_custkey = o_custkey AND o_orderkey = l_orderkey
GROUP BY c_name, c_custkey, o_orderkey, o_orderdate, o_totalprice
ORDER BY o_totalprice DESC, o_orderdate, o_orderkey
LIMIT {k}
"""


def local_supplier_volume_sql(region_name: str = "ASIA", start: str = "1994-01-01") -> str:
    return LOCAL_SUPPLIER_VOLUME_SQL.format(region=region_name, start=start)


def large_volume_customers_sql(min_quantity: float = 300, k: int = 100) -> str:
    return LARGE_VOLUME_CUSTOMERS_SQL.format(min_quantity=min_quantity, k=k)


LOCAL_SUPPLIER_VOLUME_SQL_DEFAULT = local_supplier_volume_sql()
LARGE_VOLUME_CUSTOMERS_SQL_DEFAULT = large_volume_customers_sql()
