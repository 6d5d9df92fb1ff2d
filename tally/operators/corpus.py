"""Corpus operators: label filter, tokenized documents, dense ids, token
streams and per-word class counts.

A *document* is one input row. Reviews may repeat (the same row stored
twice), and each copy counts as its own document, so operators that group
by document use a per-row ``doc_key`` rather than ``review_id``. The key is
taken right after the scan, where it is a pure function of the file split
and the row's position in it, so a recomputed task gives every row the same
key again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tally.functions.text import tokens
from tally.session import cut_lineage, spread_input

POLAR_LABELS = (0, 4)
NEGATIVE, POSITIVE = POLAR_LABELS


def keep_labels(df: DataFrame, labels: Sequence[int] = POLAR_LABELS, column: str = "label") -> DataFrame:
    """Rows whose label is one of ``labels``; null and other labels drop."""
    return df.where(F.col(column).isin(list(labels)))


def with_doc_key(df: DataFrame) -> DataFrame:
    """Add ``doc_key``, unique per row, without a shuffle."""
    return df.withColumn("doc_key", F.monotonically_increasing_id())


def documents(reviews: DataFrame, tokenizer: str = "word", id_col: str = "review_id",
              keep: Sequence[str] = ("business_id",),
              labels: Sequence[int] | None = POLAR_LABELS, key: str | None = None) -> DataFrame:
    """Kept reviews as documents: ``doc_key, id, label, tokens`` plus the
    ``keep`` columns, one row per kept input row, tokenized after the scan's
    work is spread over the cluster's cores. Rows are kept when their label
    is one of ``labels``; ``labels=None`` keeps every row.

    ``key`` names a column that is already unique per row to use as
    ``doc_key``; it is required when ``reviews`` is not a scan (for example
    an aggregate), because a generated key is only stable at the scan."""
    extra = [c for c in keep if c in reviews.columns and c != "text"]
    chosen = reviews if labels is None else keep_labels(reviews, labels)
    picked = chosen.select(id_col, "label", "text", *extra, *([F.col(key).alias("doc_key")] if key else []))
    kept = picked if key else with_doc_key(picked)
    kept = spread_input(kept)
    text = ["text"] if "text" in keep else []
    return kept.select("doc_key", F.col(id_col).alias("id"), "label",
                       tokens("text", tokenizer).alias("tokens"), *extra, *text)


def prepare_corpus(reviews: DataFrame, tokenizer: str = "word", id_col: str | None = "review_id") -> DataFrame:
    """``(id, label, tokens)`` for every kept review row, repeats kept.

    With ``id_col=None`` the kept rows are numbered 1..n instead, label
    descending (then ``review_id`` where the input has one), as
    :func:`assign_ids` does."""
    if id_col is None:
        kept = keep_labels(reviews)
        order = [F.col("label").desc()] + ([F.col("review_id").asc()] if "review_id" in reviews.columns else [])
        numbered = assign_ids(kept, order, "_dense_id")
        return documents(numbered, tokenizer, "_dense_id", keep=()).select("id", "label", "tokens")
    return documents(reviews, tokenizer, id_col, keep=()).select("id", "label", "tokens")


def token_stream(docs: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per token occurrence: ``(doc_key, id, label, word)`` and, on
    request, the token's position ``pos`` in its document. Documents without
    tokens give no rows."""
    extra = [c for c in ("doc_key",) if c in docs.columns]
    if with_position:
        return docs.select(*extra, "id", "label", F.posexplode("tokens").alias("pos", "word"))
    return docs.select(*extra, "id", "label", F.explode("tokens").alias("word"))


def bag_of_words(docs: DataFrame) -> DataFrame:
    """Term counts per document and word: ``(id, label, word, count)``.

    Grouping is by ``doc_key`` so repeated input rows stay separate
    documents with identical rows; the partial aggregation runs in the task
    that tokenized the document, so only one row per (document, word) is
    shuffled."""
    return (token_stream(docs)
            .groupBy("doc_key", "id", "label", "word")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("id", "label", "word", "count"))


def _label_count(label: int) -> Column:
    return F.sum(F.when(F.col("label") == label, 1).otherwise(0)).cast("long")


def class_frequencies(docs: DataFrame) -> DataFrame:
    """Per-word occurrences in negative and positive documents:
    ``(word, used_negative, used_positive)``, 0 where a class lacks the word.

    The map side pre-aggregates per word, so a stop word that fills a third
    of all tokens still sends one row per task to the shuffle."""
    return (token_stream(docs)
            .groupBy("word")
            .agg(_label_count(NEGATIVE).alias("used_negative"),
                 _label_count(POSITIVE).alias("used_positive")))


def assign_ids(df: DataFrame, order_by: Sequence[Column], id_col: str = "id") -> DataFrame:
    """Dense ids 1..n in ``order_by`` order, computed without a single-task
    window.

    The rows are range-partitioned and sorted, stored in the checkpoint
    folder so partition contents stay fixed, and each partition's rows are
    numbered locally; a table of one row per partition (its row count and
    starting offset) is small by construction and is broadcast back.
    A per-row key taken at the scan is the last sort key, so rows equal in
    every sort key (repeated rows, possibly a large share of the table) may
    still be spread over several range partitions; being adjacent in the
    order, they take consecutive ids.
    """
    sorted_rows = (df.withColumn("_tiebreak", F.monotonically_increasing_id())
                   .orderBy(*order_by, F.col("_tiebreak"))
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mono", F.monotonically_increasing_id()))
    sorted_rows = cut_lineage(sorted_rows)
    local = sorted_rows.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return (numbered
            .withColumn(id_col, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
            .drop("_part", "_mono", "_local", "_offset", "_tiebreak"))


def assign_review_ids(reviews: DataFrame) -> DataFrame:
    """Kept reviews numbered 1..n by label descending, then review_id:
    ``(id, review_id, label)``."""
    kept = keep_labels(reviews).select("review_id", "label")
    return (assign_ids(kept, [F.col("label").desc(), F.col("review_id").asc()])
            .select("id", "review_id", "label"))
