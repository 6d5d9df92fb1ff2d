"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component
    is the smallest node reachable.

    Alternates two rewrites that each point neighbours at a smaller one,
    which takes a number of passes logarithmic in the longest path. A node's
    neighbours are reduced before they are shuffled, so a hub costs no task
    more than its share. Links may repeat, point either way or be loops.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a is not null and a != b").distinct(), "links")
    known = _content(links)
    while True:
        # larger neighbours of each node move to its smallest neighbour
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a and b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # each node and its smaller neighbours move to the smallest of them
        large = stored(large.distinct(), "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        moved = small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = stored(moved.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        if known == (known := _content(after)):
            break
        links = after
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _content(links: DataFrame) -> tuple:
    """Count and summed hashes, equal for equal sets of links."""
    word = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(word.bitwiseAND(0xFFFFFFFF)),
                           F.sum(F.shiftrightunsigned(word, 32))).first())
