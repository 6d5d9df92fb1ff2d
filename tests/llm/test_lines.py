"""Repeated lines: equal to a statement of the result and to plain Python."""

from __future__ import annotations

import os
import time
from collections import defaultdict

import pytest

from tally.llm import lines, queries
from tests.conftest import same_bag


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_statement(spark, folder):
    import duckdb
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT DISTINCT * FROM read_parquet('{path}/documents.parquet')")
    got = queries.repeated_lines_dropped(spark, path).distinct().collect()
    assert same_bag([tuple(r) for r in got], con.execute(queries.REPEATED_LINES_SQL).fetchall())


def plain(rows):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        drop = [doc_id is not None and len(key(l)) >= 40 and len(holders[key(l)]) >= 5 and doc_id != max(holders[key(l)])
                for l in all_lines]
        out.append((doc_id, len(drop), sum(drop), "\n".join(l for l, d in zip(all_lines, drop) if not d)))
    return out


@pytest.mark.parametrize("batches", [1, 3, 10])
def test_equals_plain_python(spark, batches):
    long, other = "A line that is long enough to be dropped É", "é" * 40
    rows = [(i, f"own {i}\n{long}\r\n\n  {long.replace('A', 'a')}\x0b") for i in range(20)]
    rows += [(100 + i, f"{other}\n{other}") for i in range(5)] + [(200 + i, "É" * 40) for i in range(4)]
    rows += [(300 + i, "e" * 39) for i in range(6)] + [(0, "another row of document 0\n" + long)]
    rows += [(400, None), (401, ""), (402, "\n"), (None, long), (5, f"own 5\n{long}\r\n\n  {long.replace('A', 'a')}\x0b")]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, key long, last string")
    got = [tuple(r) for r in lines.drop_repeated_lines(docs, batches=batches).collect()]
    assert same_bag(got, plain(rows))


def test_runs_are_merged_by_levels_and_settled_lines_are_not_added_again(spark):
    runs = lines.LineRuns(spark, least=2, runs_per_level=2)
    batch = lambda *rows: spark.createDataFrame([(k, 0, d) for k, d in rows], "key long, check long, doc_id long")
    runs.add(batch((1, 5), (1, 6), (2, 5)))
    runs.add(batch((1, 3), (1, 4), (3, 3)))
    assert [len(level) for level in runs.levels] == [0, 1]
    assert {tuple(r) for r in spark.table(runs.levels[1][0]).collect()} == {(1, 0, 2, 6), (2, 0, 1, 5), (3, 0, 1, 3)}
    runs.add(batch((1, 9), (2, 9)))
    assert {tuple(r) for r in runs.repeated().collect()} == {(1, 0, 9), (2, 0, 9)}
    runs.forget()


def test_long_text_and_empty_table(spark):
    line = "one line of many in a very long text, it is repeated "
    text = "\n".join(f"{line}{i}" for i in range(100_000))
    docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    begin = time.monotonic()
    got = {r.doc_id: (r.n_lines, r.n_dropped, len(r.kept)) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {i: (100_000, 100_000, 0) for i in range(4)} | {4: (100_000, 0, len(text))}
    assert time.monotonic() - begin < 60
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0
