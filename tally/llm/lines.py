"""Removal of lines that many documents repeat, by sorted runs of line hashes.

Every line of a text that is long enough has a key: the line without white
space around it and with A-Z in lower case. ``LineRuns`` keeps what is known of
the keys in sorted runs, as stores that take many writes do: each batch of
documents is merged against the runs, and what it adds becomes a new run. Runs
of one level are merged into one of the next, so their number grows with the
logarithm of the batches. Runs are bucketed by key, so merging a batch moves
the batch's keys only.

All work is done by built-in expressions. Of each line 16 bytes of hash are
shuffled; texts move once at most, when the lines to drop are joined to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.session import fresh_location

LEAST_CHARACTERS = 40
LEAST_DOCUMENTS = 5
BATCHES = 4
RUNS_PER_LEVEL = 2

_KEY = ["key", "check"]
_SPACE = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Levels of sorted runs of (key, check, documents, last): a line's hash in
    two parts, how many documents hold it, and the largest doc_id of them.

    A line that one run knows from ``least`` documents is settled: later batches
    add it only where they hold a larger doc_id. So a line of every page costs
    each batch nothing but the look-up. Batches may come in any order, but a
    document's lines belong to one batch.
    """

    def __init__(self, spark: SparkSession, least: int = LEAST_DOCUMENTS, runs_per_level: int = RUNS_PER_LEVEL):
        self._spark, self._least, self._most = spark, least, runs_per_level
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch's lines (key, check, doc_id), which may repeat."""
        new = lines.groupBy(*_KEY).agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
        for run in self._runs():
            settled = run.where(F.col("documents") >= self._least).select(*_KEY, F.col("last").alias("settled"))
            new = new.join(settled, [new.key == settled.key, new.check == settled.check, new["last"] <= settled.settled], "left_anti")
        self._put(new.repartition(self._buckets, *_KEY), 0)

    def repeated(self) -> DataFrame:
        """(key, check, last) of all lines that enough documents hold."""
        return self._merged(self._runs()).where(F.col("documents") >= self._least).select(*_KEY, "last")

    def forget(self) -> None:
        """Take the runs out of the session's catalog. Their files stay."""
        for name in sum(self.levels, []):
            self._spark.sql(f"DROP TABLE {name}")
        self.levels = []

    def _runs(self) -> list[DataFrame]:
        return [self._spark.table(name) for level in self.levels for name in level]

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        """One run of several: neighbours in key order meet in a merge join."""
        def merge(one: DataFrame, two: DataFrame) -> DataFrame:
            two = two.select(*_KEY, F.col("documents").alias("more"), F.col("last").alias("other"))
            return one.join(two, _KEY, "full").select(
                *_KEY, (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("documents"),
                F.greatest("last", "other").alias("last"))
        return reduce(merge, runs)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = fresh_location(self._spark, "line-run")
        name = path.rsplit("/", 1)[-1].replace("-", "_")
        run.write.bucketBy(self._buckets, *_KEY).sortBy(*_KEY).option("path", path).saveAsTable(name)
        self.levels[level].append(name)
        if len(self.levels[level]) == self._most:
            full = self.levels[level]
            self.levels[level] = []
            self._put(self._merged([self._spark.table(n) for n in full]), level + 1)
            for old in full:
                self._spark.sql(f"DROP TABLE {old}")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(docs: DataFrame, least_characters: int = LEAST_CHARACTERS,
                        least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Texts without the lines that ``least_documents`` or more documents hold;
    only the document of the largest doc_id among them keeps its lines.

    Takes (doc_id, text) and ignores other columns. Returns a row per input
    row: doc_id, n_lines, n_dropped and kept, the other lines joined by line
    feeds. A null or empty text is one empty line. Rows that share a doc_id are
    one document; rows without doc_id keep all lines and count for none.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    key = F.translate(F.btrim("line", F.lit(_SPACE)), _CAPITALS, _CAPITALS.lower())
    lines = (docs.where("doc_id is not null")
             .select("doc_id", F.xxhash64("text").alias("row"), _lines(F.col("text")).alias("lines"))
             .select("doc_id", "row", F.posexplode("lines").alias("at", "line"))
             .select("doc_id", "row", "at", key.alias("line")).where(F.length("line") >= least_characters)
             .select("doc_id", "row", "at", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")))
    path = fresh_location(spark, "lines")
    lines.write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)

    runs = LineRuns(spark, least_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    repeated = stored(runs.repeated(), "repeated-lines")
    runs.forget()

    dropped = stored(lines.join(repeated, _KEY).where("doc_id != last").groupBy("doc_id", "row")
                     .agg(F.collect_set("at").alias("dropped")), "dropped-lines")
    found = docs.withColumn("row", F.xxhash64("text")).join(dropped, ["doc_id", "row"], "left")
    places = F.array_except(F.sequence(F.lit(0), F.size(_lines(F.col("text"))) - 1), F.col("dropped"))
    # the outer array holds the split text, so that it is split once, not once a line
    left = F.transform(F.array(_lines(F.col("text"))), lambda all_lines: F.transform(places, lambda i: all_lines[i]))[0]
    return found.select(
        "doc_id", F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(left, "\n")).alias("kept"))
