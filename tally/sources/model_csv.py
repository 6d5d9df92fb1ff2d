"""The six-column model as a headerless ``;`` text file, and back.

Alpha-rule words can contain, start or end with newlines, tabs and quotes,
so fields are quoted where needed, surrounding whitespace is kept on both
write and read, and the reader parses multi-line records. Doubles are
written in Java's shortest round-trip form, so they read back bit for bit
(values near 1e-322 included); counts are written as integers. Records end in
a newline, named to the reader: left to find out, it would take the first line
ending of a file, which may belong to a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MODEL_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("prob_negative", T.DoubleType()),
    T.StructField("prob_positive", T.DoubleType()),
    T.StructField("negative_count", T.LongType()),
    T.StructField("positive_count", T.LongType()),
    T.StructField("total_count", T.LongType()),
])

_OPTIONS = {
    "sep": ";",
    "lineSep": "\n",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_model_csv(model: DataFrame, path: str, single_file: bool = False) -> None:
    """Export the model table to ``path`` (a folder of part files),
    uncompressed, replacing what was there.

    ``single_file=True`` writes one part file, as tools that expect a single
    file need; it sends the whole model through one writer task, so it is
    meant for models that fit one task."""
    df = model.select(*[model[f.name].cast(f.dataType) for f in MODEL_SCHEMA.fields])
    if single_file:
        df = df.repartition(1)
    (df.write.mode("overwrite").options(**_OPTIONS).option("compression", "none")
     .option("quoteAll", "false").csv(path))


def read_model_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a model file written by :func:`write_model_csv` into typed columns."""
    return (spark.read.schema(MODEL_SCHEMA).options(**_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
