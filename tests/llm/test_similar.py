"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tally.llm import similar

SCHEMA = "doc_id long, text string, grp string, set_id int, component_id string"


def brute_force(rows):
    """{position: (number of shingles, component)} by comparing every pair."""
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = [doc_id for doc_id, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and None not in (component[i], component[j]) and component[i] != component[j] \
                        and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    return [(rows[i][0], len(s), component[i]) for i, s in enumerate(sets)]


def made_rows(seed):
    """Invented texts: originals, copies with changed words, shared passages."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7)))
    passage = [word() for _ in range(60)]
    rows = []
    for i in range(40):
        base = [word() for _ in range(rnd.choice([1, 4, 5, 6, 30, 120, 400]))]
        if i % 3 == 0:
            base += passage
        for _ in range(rnd.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + len(base) // 60)):
                copy[rnd.randrange(len(copy))] = word()
            rows.append((len(rows) * 7 % 1009, rnd.choice([" ", "\n", "\t "]).join(copy).upper()))
    return rows


@pytest.mark.parametrize("seed,chunk", [(1, similar.CHUNK_SHINGLES), (2, 150)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, seed, chunk):
    monkeypatch.setattr(similar, "CHUNK_SHINGLES", chunk)
    monkeypatch.setattr(similar, "VISITORS", 2)
    rows = made_rows(seed)
    rnd = random.Random(9)
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (None, "one"), rows[3],
             (2005, "x " * 30_000)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "g", 1, None) for i, t in rows], SCHEMA)
    got = [tuple(r) for r in similar.similar_documents(docs).collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows), key=repr)


def test_boundary_similarity_links(spark):
    """80 of 100 shingles shared is exactly 0.8; 79 of 100 is less."""
    same = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(same)), (2, " ".join(same[:84])), (3, " ".join(f"v{w}" for w in same)),
            (4, " ".join(f"v{w}" for w in same[:83]))]
    got = {r.doc_id: r.component_id for r in
           similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}


def test_one_pair_joins_two_large_families(spark, monkeypatch):
    """Texts are stretches of one row of invented words. Those that start up
    to 111 words apart are similar, so of the two families in a row only the
    last of one and the first of the other are."""
    monkeypatch.setattr(similar, "CHUNK_SHINGLES", 5000)
    starts = [*range(31), *range(141, 172)]
    rows = [(1000 * k + i, " ".join(f"{k}w{j}" for j in range(i, i + 1004))) for k in range(4) for i in starts]
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, i // 1000 * 1000) for i, _ in rows}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar.similar_documents(empty).collect() == []
