"""Removal of repeated strings against a table of all 100-byte strings."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm import repeats


def brute_force(rows):
    seen, out = set(), []
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99 if doc_id is not None else 0):
            if (part := data[i:i + 100]) in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(part)
        out.append((doc_id, len(data), bytes(b for b, g in zip(data, gone) if not g),
                    sum(g and not p for p, g in zip(b"\0" + gone, gone))))
    return sorted(out, key=repr)


def removed(spark, rows):
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    return sorted(((r.doc_id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in repeats.remove_repeats(docs).collect()), key=repr)


@pytest.mark.parametrize("spans,block", [(repeats.SPANS_PER_ANCHOR, repeats.INDEX_BYTES), (3, 5000)])
def test_equals_brute_force(spark, monkeypatch, spans, block):
    monkeypatch.setattr(repeats, "SPANS_PER_ANCHOR", spans)
    rnd = random.Random(spans)
    text = lambda n: "".join(rnd.choices("abcde fghé\0", k=n))
    passages = [text(n) for n in (99, 100, 101, 150, 400)]
    rows = [(i * 37 % 101, text(rnd.randint(0, 300)) + rnd.choice(passages) + text(rnd.randint(0, 50)) + rnd.choice(passages))
            for i in range(100)]
    rows += [(200 + i, rows[i][1]) for i in range(10)] + [(300, "a" * 5000), (301, "ab" * 400), (302, ""), (303, None), (None, rows[0][1])]
    assert removed(spark, rows) == brute_force(rows)


def test_given_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert removed(spark, rows) == brute_force(rows)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=8), st.integers(1, 12))
def test_suffixes_and_common_prefixes(parts, least):
    data = np.concatenate([np.frombuffer(p.encode() + b"\xff", np.uint8) + np.uint8(1) for p in parts])
    suffix = lambda i: bytes(data[i:]).split(b"\0")[0]
    order = repeats.suffix_array(data)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: (suffix(i), i))
    got = repeats.repeated_neighbours(data, order, least)
    want = [i > 0 and len(os.path.commonprefix([suffix(order[i - 1]), suffix(order[i])])) >= least for i in range(len(order))]
    assert got.tolist() == want


def test_empty_table(spark):
    assert removed(spark, []) == []
