"""Repeated passages by content-defined chunks. Texts are made up."""

from __future__ import annotations

import random

import numpy as np

from tally.llm import chunks


def text(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghié", k=rnd.randint(2, 7))) for _ in range(n))


def starts(data):
    return chunks.chunk_starts(np.frombuffer(data, np.uint8), np.array([0, len(data)])).tolist()


def test_gear_hash_equals_the_rolling_one():
    data = text(1, 50).encode()
    rolling = 0
    for byte, got in zip(data, chunks.gear_hashes(np.frombuffer(data, np.uint8)).tolist()):
        rolling = ((rolling << 1) + int(chunks._GEAR[byte])) % 2 ** 32
        assert got == rolling


def test_cuts_resist_insertions():
    data = text(2, 2000).encode()
    moved = b"inserted " + data
    same = {s + 9 for s in starts(data)} & set(starts(moved))
    assert len(same) >= len(starts(data)) - 3
    sizes = np.diff(starts(data))
    assert sizes.min() > chunks.REACH and 50 < sizes.mean() < 90
    assert all((data[s] & 0xC0) != 0x80 for s in starts(data))


def test_passages_go_and_the_rest_stays(spark):
    passage = text(3, 60)
    rows = [(i, text(100 + i, 200) + (" " + passage + " " if i % 5 == 0 else " ") + text(500 + i, 100)) for i in range(50)]
    rows += [(60, rows[1][1]), (61, None), (62, ""), (None, rows[1][1]), (63, "x" * 200_000), (rows[2])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(4)
    got = chunks.remove_repeated_chunks(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        removed = sum(s.length for s in r.spans)
        assert r.n_bytes == removed + len(r.text.encode())
        if r.doc_id == 60:
            assert removed > r.n_bytes - chunks.REACH - 1
        elif r.doc_id not in (None, 63):
            assert (removed > 100) == (r.doc_id % 5 == 0 and 0 < r.doc_id < 50) and (removed == 0) == (removed <= 100)
    repeated = {(r.doc_id, r.first_id) for r in chunks.repeated_chunks(docs).collect() if r.doc_id != 63}
    assert repeated == {(i, 0) for i in range(5, 50, 5)} | {(60, 1)}


def test_exact_copies_go_whole(spark):
    """Copies of any length, each between other neighbours."""
    originals = [text(700 + n, 300)[:n].strip() for n in (3, 20, 33, 50, 66, 80, 120, 200, 1000)]
    rows = [t for i, t in enumerate(originals) for t in (t, text(800 + i, 9 + i))] + originals[::-1]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.text for r in chunks.remove_repeated_chunks(docs).collect()}
    first = len(rows) - len(originals)
    assert [got[i] for i in range(len(rows))] == rows[:first] + [""] * len(originals)


def plain_cuts(data):
    """Chunk starts by the rule itself: a cut follows the smallest hash within reach."""
    def gear(i):
        return sum(int(chunks._GEAR[data[i - d]]) << d for d in range(min(i + 1, 32))) % 2 ** 32
    hashes = {i: gear(i) for i in range(len(data)) if i + 1 == len(data) or (data[i + 1] & 0xC0) != 0x80}
    near = lambda i: (hashes[j] for j in range(i - chunks.REACH, i + chunks.REACH + 1) if j != i and j in hashes)
    return [0] * (len(data) > 0) + [i + 1 for i in hashes if chunks.REACH < i + 1 < len(data) - chunks.REACH and hashes[i] < min(near(i))]


def plain_removal(rows):
    seen, out = set(), {}
    for doc_id, value in sorted(rows):
        data, runs = value.encode(), []
        edges = plain_cuts(data) + [len(data)]
        for a, b in zip(edges, edges[1:]):
            if data[a:b] not in seen:
                seen.add(data[a:b])
            elif runs and runs[-1][1] == a:
                runs[-1][1] = b
            else:
                runs.append([a, b])
        out[doc_id] = [(a, b - a) for a, b in runs if b - a >= chunks.LEAST_RUN or (a, b) == (0, len(data))]
    return out


def test_equals_removal_by_the_rule_itself(spark):
    rnd = random.Random(11)
    shared = [text(900 + i, n) for i, n in enumerate((4, 9, 15, 25, 40, 80))]
    rows = []
    for i in range(120):
        parts = [rnd.choice(shared) if rnd.random() < 0.4 else text(rnd.random(), rnd.randint(1, 40)) for _ in range(rnd.randint(0, 6))]
        rows.append((i * 37 % 121, "\n".join(parts)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in chunks.remove_repeated_chunks(docs).collect()}
    want = plain_removal(rows)
    assert got == want and sum(map(len, want.values())) > 30


def test_common_phrases_stay(spark):
    """A footer that every text ends with is no repeated passage."""
    rows = [(i, f"{text(i, 60)}\nAll rights reserved by the authors of this page.") for i in range(30)]
    got = chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == rows


def test_empty_table(spark):
    assert chunks.remove_repeated_chunks(spark.createDataFrame([], "doc_id long, text string")).count() == 0
