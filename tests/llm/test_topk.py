"""Exact vector search against all inner products."""

from __future__ import annotations

import math
import random

import pytest

from tally.llm import topk


@pytest.mark.parametrize("block", [topk.CANDIDATES_PER_BLOCK, 30])
def test_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "CANDIDATES_PER_BLOCK", block)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 4)
    rnd = random.Random(5)
    rows = [(i, [rnd.choice([rnd.gauss(0, 1), 0.0, 0.5]) for _ in range(8)]) for i in range(300)]
    rows += [(400 + i, [0.5] * 8) for i in range(12)]  # ties
    rows += [(500, None), (550, [1.0, None] * 4), (600, [math.nan] * 8), (650, [math.inf] * 8), (700, [0.0] * 8), (None, [9.0] * 8), (750, [1.0, 2.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = [tuple(r) for r in topk.top_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()]
    stored = {r.vec_id: r.embedding for r in vectors.collect() if r.vec_id is not None}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in stored.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q, a in whole.items():
        if q % 50 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q and len(a) == len(b))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)]
    assert sorted(got) == sorted(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_vectors(empty, empty, 5).collect() == []
