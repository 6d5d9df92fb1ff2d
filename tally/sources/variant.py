"""Semi-structured review values: each row held as one variant object.

Filters and projections should run on typed columns *before* rows are
wrapped, because Catalyst cannot push a predicate on a variant field into
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEW_FIELDS = {"review_id": "bigint", "business_id": "bigint", "label": "int", "text": "string"}


def to_variant_rows(df: DataFrame, column: str = "val") -> DataFrame:
    """One variant object per row, holding every column of ``df``."""
    return df.select(F.expr("to_variant_object(struct(*))").alias(column))


def read_variant(spark: SparkSession, path: str, column: str = "val") -> DataFrame:
    """Parquet rows at ``path`` as one variant object each."""
    return to_variant_rows(spark.read.parquet(path), column)


def extract_fields(df: DataFrame, fields: Mapping[str, str] = REVIEW_FIELDS,
                   column: str = "val") -> DataFrame:
    """Typed columns read out of a variant column by path; a missing or null
    field reads as null."""
    return df.select(*[F.try_variant_get(F.col(column), f"$.{name}", dtype).alias(name)
                       for name, dtype in fields.items()])
