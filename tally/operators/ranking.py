"""Exact order statistics without gathering a group into one task.

A window ``partitionBy(group).orderBy(value)`` sorts each group inside a
single task, and ``percentile`` buffers each group's values in one
aggregation buffer; both fail when one group holds a large share of the
rows. Here the rows are range-partitioned by ``(group, value)`` instead (with
a per-row key last, so even many equal values may split), so a large group
spans many tasks, and each row's position inside its group is
its partition-local position plus the sizes of the group's slices in
earlier partitions. The table of slice sizes has at most one row per
(partition, group) pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import cut_lineage


def positions_in_group(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """``df`` plus ``_pos`` (0-based rank of ``value`` inside its group,
    ties in any order) and ``_n`` (the group's size)."""
    keys = list(group)
    tiebreak = F.col("_tiebreak")
    ordered = (df.withColumn("_tiebreak", F.monotonically_increasing_id())
               .repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], F.col(value).asc_nulls_first(),
                                   tiebreak)
               .sortWithinPartitions(*keys, value, tiebreak)
               .drop("_tiebreak")
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    ordered = cut_lineage(ordered)
    slices = ordered.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_mono").alias("_m0"))
    by_group = Window.partitionBy(*keys).orderBy("_part")
    slices = slices.select(
        "_part", *keys, "_m0",
        F.coalesce(F.sum("_c").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    on = [ordered[k].eqNullSafe(slices[k]) for k in ("_part", *keys)]
    joined = ordered.join(slices, on).select(ordered["*"], slices["_m0"], slices["_before"], slices["_n"])
    return (joined.withColumn("_pos", F.col("_before") + F.col("_mono") - F.col("_m0"))
            .drop("_part", "_mono", "_m0", "_before"))


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str,
                      quantiles: dict[str, float]) -> DataFrame:
    """Per group: ``runs`` (non-null values) and, for each ``name: q``, the
    q-quantile at position ``q*(n-1)`` of the sorted values, interpolating
    linearly between neighbours. Null keys form their own groups."""
    keys = list(group)
    ranked = positions_in_group(df.where(F.col(value).isNotNull()), keys, value)
    needed = F.lit(False)
    for q in quantiles.values():
        at = F.lit(q) * (F.col("_n") - 1)
        needed = needed | (F.col("_pos") == F.floor(at)) | (F.col("_pos") == F.ceil(at))
    ranked = ranked.where(needed)
    picks: list[Column] = [F.max("_n").alias("runs")]
    for name, q in quantiles.items():
        at = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(at), F.ceil(at)
        frac = at - lo
        v = F.col(value).cast("double")
        lo_v = F.max(F.when(F.col("_pos") == lo, v))
        hi_v = F.max(F.when(F.col("_pos") == hi, v))
        picks.append((lo_v + (hi_v - lo_v) * F.max(frac)).alias(name))
    return ranked.groupBy(*keys).agg(*picks)


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum over the rows of the
    group up to this one in ``order``, itself included. Rows equal in ``order``
    come one after the other in any order."""
    keys = list(group)
    dealt = cut_lineage(df.withColumn("_tiebreak", F.monotonically_increasing_id())
                        .repartitionByRange(*[F.col(k).asc_nulls_first() for k in (*keys, *order)], "_tiebreak")
                        .withColumn("_part", F.spark_partition_id()))
    slices = dealt.groupBy("_part", *keys).agg(*[F.sum(v).alias(f"_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_part", *keys, *[F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    so_far = Window.partitionBy("_part", *keys).orderBy(*order, "_tiebreak").rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.withColumns({v: F.sum(v).over(so_far) for v in values}).drop("_tiebreak")
    joined = summed.join(slices, [summed[k].eqNullSafe(slices[k]) for k in ("_part", *keys)])
    return joined.select(*[(summed[c] + slices[f"_{c}"]).alias(c) if c in values else summed[c] for c in df.columns])


def next_in_group(df: DataFrame, group: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """``df`` plus ``name``: ``value`` of the next row of its group in ``order``,
    null for the last one. ``order`` is unique within a group. Unlike a window,
    this leaves no group to one task."""
    placed = positions_in_group(df, group, order).drop("_n")
    after = placed.select(*[F.col(k).alias(f"_{k}") for k in group], (F.col("_pos") - 1).alias("_before"), F.col(value).alias(name))
    same = [placed[k].eqNullSafe(after[f"_{k}"]) for k in group]
    return placed.join(after, [*same, placed["_pos"] == after["_before"]], "left").select(*[placed[c] for c in df.columns], name)
