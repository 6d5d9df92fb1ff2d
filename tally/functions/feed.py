"""Field extraction and validation for review-feed messages.

A message's payload is JSON text that may be truncated, may carry its keys
in any order, and may spell the label as a number, an integral float, a
string of digits or something else entirely. Fields are read through a
variant so each one's JSON type can be checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


FIELDS = ("review_id", "business_id", "label", "text", "written_at")


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def _integral(name: str, dtype: str) -> Column:
    """Field ``name`` as ``dtype`` when it is a JSON number with no fraction."""
    field, kind = F.col(f"_f_{name}"), F.col(f"_t_{name}")
    d = F.try_variant_get(field, "$", "double")
    return F.when(_is_number(kind) & (d == F.floor(d)),
                  F.try_variant_get(field, "$", "decimal(38,0)").try_cast(dtype))


def _integer_like(name: str, dtype: str) -> Column:
    """An integral number, or a string of digits with an optional sign."""
    s = F.try_variant_get(F.col(f"_f_{name}"), "$", "string")
    return F.when(F.col(f"_t_{name}") == "STRING",
                  F.when(s.rlike(r"\A[+-]?[0-9]+\z"), s.try_cast(dtype))
                  ).otherwise(_integral(name, dtype))


def _string(name: str) -> Column:
    return F.when(F.col(f"_t_{name}") == "STRING", F.try_variant_get(F.col(f"_f_{name}"), "$", "string"))


def _written_at(s: Column) -> Column:
    day, time = r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    return F.when(s.rlike(rf"\A{day}(T{time}Z| {time})\z"), s.try_cast("timestamp_ntz"))


def parse_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields of every feed row: ``seq, arrived_at, review_column,
    valid, review_id, business_id, label, text, written_at``, plus the feed
    columns named in ``keep``.

    ``valid`` means the payload is one JSON object and nothing else; invalid
    payloads and missing fields give nulls. ``written_at`` accepts ISO text
    with ``T`` and ``Z`` as well as space-separated text, taken as UTC
    wall-clock time; other forms give null.

    The parser stops after the first value and ignores what follows. So the
    payload is read as the only element of an array, and once more within an
    object: text after it would have to close both. Each field and its JSON type are then taken
    out once, in projections of their own: the typed columns refer to them
    several times, and Catalyst keeps an expression that is referenced
    more than once in its own projection rather than repeating it."""
    v = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")))
    within = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("payload"), F.lit("}")))
    single = F.try_variant_get(v, "$[1]", "variant").isNull()
    parsed = feed.select("seq", "arrived_at", F.col("review_id").alias("review_column"), *keep,
                         v.alias("_v"),
                         (F.col("payload").rlike(r"^[ \t\r\n]*\{") & v.isNotNull() & within.isNotNull() & single).alias("valid"))
    base = ["seq", "arrived_at", "review_column", *keep, "valid"]
    fields = parsed.select(*base, *[F.try_variant_get(F.col("_v"), f"$[0].{n}", "variant").alias(f"_f_{n}")
                                    for n in FIELDS])
    kinds = fields.select(*base, *[f"_f_{n}" for n in FIELDS],
                          *[F.schema_of_variant(F.col(f"_f_{n}")).alias(f"_t_{n}") for n in FIELDS])
    valid = F.col("valid")
    return kinds.select(
        *base,
        F.when(valid, _integral("review_id", "bigint")).alias("review_id"),
        F.when(valid, _integral("business_id", "bigint")).alias("business_id"),
        F.when(valid, _integer_like("label", "int")).alias("label"),
        F.when(valid, _string("text")).alias("text"),
        F.when(valid, _written_at(_string("written_at"))).alias("written_at"))


def feed_status() -> Column:
    """Validation outcome of a parsed message: ``invalid_json``,
    ``bad_label`` (not an integer 0 to 4), ``no_text`` or ``accepted``."""
    return (F.when(~F.col("valid"), F.lit("invalid_json"))
            .when(F.col("label").isNull() | ~F.col("label").between(0, 4), F.lit("bad_label"))
            .when(F.col("text").isNull(), F.lit("no_text"))
            .otherwise(F.lit("accepted")))
