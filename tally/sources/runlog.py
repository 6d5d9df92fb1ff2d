"""Semicolon timing logs as text: writing run rows and parsing raw lines.

Two layouts exist, told apart by file name:

- phase logs (``*_sentiment_stats.csv``):
  ``repetition;query_type;elapsed_seconds;elapsed_milli``
- sweep logs (``*_tpch_sweep.csv``):
  ``query_id;query_index;schema_name;warehouse_size;elapsed_seconds;elapsed_milli``

Old files end lines in ``\\r\\r\\n`` or ``\\r\\n``, contain blank lines, lines
with a field too few or too many, ``n/a`` in number fields, exponent-form
seconds and padded fields. Lines are therefore read as plain text and
parsed with explicit rules rather than by a lenient CSV reader: trailing
carriage returns are removed, fields are split on ``;`` and trimmed, the
field count must match the layout and every number must parse, otherwise
the line is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PHASE_SUFFIX = "_sentiment_stats.csv"
SWEEP_SUFFIX = "_tpch_sweep.csv"
PHASE_FIELDS = ("repetition", "query_type", "elapsed_seconds", "elapsed_milli")
SWEEP_FIELDS = ("query_id", "query_index", "schema_name", "warehouse_size", "elapsed_seconds", "elapsed_milli")
PARSED_COLUMNS = ("file_name", "line_no", "query_id", "repetition", "query_type", "query_index",
                  "schema_name", "warehouse_size", "elapsed_seconds", "elapsed_milli")


def _as_double(s: Column) -> Column:
    """Decimal text with an optional exponent; ``NaN`` and type suffixes,
    which a cast accepts, are no numbers here."""
    return F.when(s.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), s.try_cast("double"))


def _as_integer(s: Column, dtype: str) -> Column:
    """Integer text, or a number in exponent form with no fraction."""
    d = _as_double(s)
    return F.coalesce(s.try_cast(dtype), F.when(d == F.floor(d), d.try_cast(dtype)))


def parse_lines(lines: DataFrame, layout: str | None = None) -> DataFrame:
    """Typed rows of the well-formed lines of ``lines`` (``file_name,
    line_no, line``). The layout comes from each file's name unless
    ``layout`` (``"phase"`` or ``"sweep"``) is given. Columns of the other
    layout are null."""
    body = F.regexp_replace(F.col("line"), "\r+$", "")
    fields = F.transform(F.split(body, ";", -1), lambda x: F.trim(x))
    if layout == "phase":
        kind = F.lit("phase")
    elif layout == "sweep":
        kind = F.lit("sweep")
    else:
        kind = (F.when(F.col("file_name").endswith(PHASE_SUFFIX), F.lit("phase"))
                .when(F.col("file_name").endswith(SWEEP_SUFFIX), F.lit("sweep")))
    def f(i: int) -> Column:
        return F.try_element_at(F.col("_f"), F.lit(i + 1))

    phase, sweep = F.col("_kind") == "phase", F.col("_kind") == "sweep"
    staged = lines.select("file_name", "line_no", fields.alias("_f"), kind.alias("_kind"))
    staged = staged.where((phase & (F.size("_f") == 4)) | (sweep & (F.size("_f") == 6)))
    typed = staged.select(
        "file_name", "line_no",
        F.when(sweep, f(0)).alias("query_id"),
        F.when(phase, _as_integer(f(0), "int")).alias("repetition"),
        F.when(phase, f(1)).alias("query_type"),
        F.when(sweep, _as_integer(f(1), "int")).alias("query_index"),
        F.when(sweep, f(2)).alias("schema_name"),
        F.when(sweep, f(3)).alias("warehouse_size"),
        F.when(phase, _as_double(f(2))).otherwise(_as_double(f(4))).alias("elapsed_seconds"),
        F.when(phase, _as_integer(f(3), "bigint")).otherwise(_as_integer(f(5), "bigint")).alias("elapsed_milli"),
        F.col("_kind"))
    numbers_ok = (F.col("elapsed_seconds").isNotNull() & F.col("elapsed_milli").isNotNull()
                  & F.when(phase, F.col("repetition").isNotNull()).otherwise(F.col("query_index").isNotNull()))
    return typed.where(numbers_ok).select(*PARSED_COLUMNS)


def format_lines(rows: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """One ``value`` line per row: the fields joined by ``;``, a null field
    written as an empty one so every line keeps its field count. Doubles are
    written in their shortest round-trip form."""
    return rows.select(F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])
                       .alias("value"))


def write_log(rows: DataFrame, path: str, fields: tuple[str, ...]) -> None:
    """Write ``rows`` as headerless ``;`` text lines under ``path``,
    replacing what was there."""
    format_lines(rows, fields).write.mode("overwrite").text(path)


def read_log(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read text lines written by :func:`write_log` and parse them with the
    ``layout``'s field-count and number rules."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"))
    parsed = parse_lines(raw, layout)
    # Empty text fields were nulls when written.
    return parsed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c)
                           if c in ("query_id", "query_type", "schema_name", "warehouse_size") else c
                           for c in parsed.columns])
