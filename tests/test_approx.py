"""Approximate queries against exact answers computed by DuckDB, within
their stated error bounds."""

import pytest

from tally.plans import corpus_queries as cq
from tally.plans import reporting as r
from conftest import duck, odd_dir, sf_dir


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_approx_vocabulary_within_two_percent(spark, folder):
    exact = {tok: size for tok, size, _ in duck(folder).execute(cq.VOCABULARY_SIZE_SQL).fetchall()}["word"]
    got = cq.approx_vocabulary_size(spark, folder).first().vocabulary
    assert abs(got - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_approx_top_words_bounds(spark, folder):
    counts = dict(duck(folder).execute(
        f"SELECT word, used_negative + used_positive FROM ({cq.CLASS_FREQUENCIES_SQL})").fetchall())
    total = sum(counts.values())
    got = {row.word: row.approx_count for row in cq.approx_top_words(spark, folder).collect()}
    assert len(got) <= 100
    assert all(abs(c - counts[w]) <= 0.001 * total for w, c in got.items())
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    must = {w for w, c in counts.items() if c > hundredth + 0.002 * total}
    assert must <= set(got)


@pytest.mark.parametrize("folder", [sf_dir("0.01"), odd_dir()], ids=["sf0.01", "odd"])
def test_approx_elapsed_percentiles_rank_error(spark, folder):
    values = {}
    for size, ms in duck(folder).execute(
            f"WITH {r.LATEST_CTE} SELECT warehouse_size, total_elapsed_time FROM latest "
            "WHERE execution_status = 'SUCCESS'").fetchall():
        values.setdefault(size, []).append(ms)
    got = {row.warehouse_size: row for row in r.approx_elapsed_percentiles(spark, folder).collect()}
    assert set(got) == set(values)
    for size, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[size].queries == n
        # A rank is a whole number, so allow the half-step to the nearest one.
        for q, value in ((0.5, got[size].p50_milli), (0.95, got[size].p95_milli)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
