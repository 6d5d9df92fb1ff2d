"""Declared schemas and readers for the tables the jobs consume.

Every table is read with its declared schema so a job never depends on what
a writer happened to infer, and so Catalyst can push filters and column
pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("payload", T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("warehouse_name", T.StringType()),
    T.StructField("warehouse_size", T.StringType()),
    T.StructField("execution_status", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("total_elapsed_time", T.LongType()),
    T.StructField("compilation_time", T.LongType()),
    T.StructField("bytes_scanned", T.LongType()),
    T.StructField("rows_produced", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

RUN_TAGS_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("suite", T.StringType()),
    T.StructField("repetition", T.IntegerType()),
    T.StructField("query_type", T.StringType()),
    T.StructField("query_index", T.IntegerType()),
    T.StructField("statement_no", T.IntegerType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("warehouse_size", T.StringType()),
    T.StructField("tagged_at", T.TimestampNTZType()),
])

TIMING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LINEITEM_SCHEMA = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DoubleType()),
    T.StructField("o_orderdate", T.TimestampNTZType()),
    T.StructField("o_orderpriority", T.StringType()),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])

SUPPLIER_SCHEMA = T.StructType([
    T.StructField("s_suppkey", T.LongType()),
    T.StructField("s_name", T.StringType()),
    T.StructField("s_nationkey", T.IntegerType()),
    T.StructField("s_acctbal", T.DoubleType()),
])

NATION_SCHEMA = T.StructType([
    T.StructField("n_nationkey", T.IntegerType()),
    T.StructField("n_name", T.StringType()),
    T.StructField("n_regionkey", T.IntegerType()),
])

REGION_SCHEMA = T.StructType([
    T.StructField("r_regionkey", T.IntegerType()),
    T.StructField("r_name", T.StringType()),
])

SCHEMAS = {
    "review_train": REVIEW_SCHEMA,
    "review_test": REVIEW_SCHEMA,
    "review_feed": FEED_SCHEMA,
    "query_history": HISTORY_SCHEMA,
    "run_tags": RUN_TAGS_SCHEMA,
    "timing_lines": TIMING_LINES_SCHEMA,
    "lineitem": LINEITEM_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "customer": CUSTOMER_SCHEMA,
    "supplier": SUPPLIER_SCHEMA,
    "nation": NATION_SCHEMA,
    "region": REGION_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (one Parquet file or
    directory per table, named ``<name>.parquet``). The folder picks the
    data set, for example the scale factor."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path pattern for reading table ``name`` as a file stream.

    The streaming file source lists a directory or a glob; the trailing
    wildcard makes the same pattern match a single-file table as well as a
    directory that new part files keep arriving in.
    """
    return table_path(folder, name) + "*"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of ``folder`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_reviews(spark: SparkSession, folder: str, name: str = "review_train") -> DataFrame:
    """Review Parquet with the declared schema (review_id, business_id, label, text)."""
    return load_table(spark, folder, name)
