"""Exact search for the vectors of highest inner product with the threshold
algorithm.

Candidates are dealt into blocks. A block keeps a list of its vectors for
every dimension, sorted by value. A query reads all lists from their best end
at the same pace and scores each vector that it meets; what is left can't
score more than the sum of the values reached, so the search ends once the
k-th best score is above that bound. The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 4_096
QUERIES_PER_BLOCK = 2_048
_EXACT = 1 << 53  # sums of products below this are exact in doubles


def search_block(queries: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """(query number, candidate number, score) of each query's ``k`` best in
    a block of integer vectors; ties go to smaller ids, and a query doesn't
    meet candidates of its own id."""
    n, dimensions = vectors.shape
    up = np.argsort(vectors, axis=0, kind="stable").T
    values = np.take_along_axis(vectors.T, up, axis=1)
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(dimensions, 1)
    points = vectors.astype(float) if most < _EXACT else vectors
    out = []
    for number, query in enumerate(queries):
        used = np.flatnonzero(query)
        falling = query[used] > 0
        seen = np.zeros(n, bool)
        best, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, depth = 0, 8
        while low < n:
            depth = min(depth, n) if len(used) else n
            met = np.concatenate([up[used[falling], n - depth:n - low].ravel(), up[used[~falling], low:depth].ravel()]) if len(used) else np.arange(n)
            mark = np.zeros(n, bool)
            mark[met] = True
            mark &= ~seen
            seen |= mark
            new = np.flatnonzero(mark)
            new = new[ids[new] != query_ids[number]]
            best = np.concatenate([best, new])
            score = np.concatenate([score, (points[new] @ query.astype(points.dtype)).astype(np.int64)])
            order = np.lexsort((ids[best], -score))[:k]
            best, score = best[order], score[order]
            reached = np.where(falling, values[used, n - depth], values[used, depth - 1])
            if len(best) == k and score[-1] > int((reached * query[used]).sum()):
                break
            low, depth = depth, 4 * depth
        out += [(number, int(i), int(s)) for i, s in zip(best, score)]
    return out


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """Each query's ``k`` vectors of highest integer inner product.

    Both tables have (vec_id, embedding); other columns are ignored.
    Components are scaled and rounded down to integers. Vectors without id,
    null ones and those with a null or non-finite component take no part, and
    only vectors of equal length meet. Returns query_id, rank from 1, vec_id
    and score; ties go to the smaller vec_id, and no vector of the query's own
    id is returned. With fewer candidates, all are returned.
    """
    def whole(df: DataFrame) -> DataFrame:
        component = F.col("embedding").cast("array<double>")
        bad = F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
                .select("vec_id", F.transform(component, lambda x: F.floor(x * scale)).alias("v"), F.size("embedding").alias("size")))

    blocks = -(-vectors.count() // CANDIDATES_PER_BLOCK) or 1
    deals = -(-queries.count() // QUERIES_PER_BLOCK) or 1
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    met = whole(vectors).select("vec_id", "v", "size", dealt(blocks).alias("block"), numbers(deals).alias("deal"), F.lit(False).alias("asks"))
    met = met.union(whole(queries).select("vec_id", "v", "size", numbers(blocks).alias("block"), dealt(deals).alias("deal"), F.lit(True).alias("asks")))
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def searched(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        points = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = search_block(points[asks], ids[~asks], ids[asks], points[~asks], k) if asks.any() and not asks.all() else []
        query, vector, score = (np.array(c, np.int64) for c in (zip(*found) if found else ((), (), ())))
        return pa.table({"query_id": ids[asks][query], "vec_id": ids[~asks][vector], "score": score})

    best = met.groupBy("size", "block", "deal").applyInArrow(searched, f"query_id {kind}, vec_id {kind}, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
