"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tally.llm import spelling
from tally.llm.queries import spelling_variants
from tests.conftest import same_bag


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:])


def plain_forms(counts):
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= 5 * counts[w] else None for w, v in near.items()}
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def plain_counts(rows, noise):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if noise and h % noise == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += len(word) >= 6
    return {w: n for w, n in counts.items() if n >= 5}


@pytest.mark.parametrize("block_words", [7, 4096])
def test_forms_equal_those_of_all_pairs(spark, block_words):
    rnd = random.Random(3)
    words = {"start" + "".join(rnd.choices("abé", k=rnd.randint(1, 5))) for _ in range(150)}
    words |= {"".join(rnd.choices("ab", k=rnd.randint(1, 6))) + "ending" for _ in range(60)} | {"z" * 500, "z" * 501, "aaaaaa", "aaaaaaa"}
    counts = {w: 5 ** rnd.randint(1, 6) for w in words}
    got = spelling.spelling_forms(spark.createDataFrame([*counts.items()], "word string, n long"), block_words).collect()
    assert same_bag([tuple(r) for r in got], plain_forms(counts))


def test_whole_query_on_odd_documents(spark, tmp_path):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("doc_id", "text")
    extra = [(None, "WITHOUT identity " * 6), (1, "É" * 7 + " ÉÉÉÉÉÉÉ×÷ " * 5), (2, None), (3, ""), (4, "a" * 100_000)]
    docs = docs.union(spark.createDataFrame(extra, docs.schema)).selectExpr("doc_id", "text", "1 as word", "2 as n")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = plain_forms(plain_counts([(r.doc_id, r.text) for r in docs.collect()], 199))
    assert same_bag([tuple(r) for r in spelling_variants(spark, str(tmp_path)).collect()], want)


def test_empty_table(spark):
    assert spelling.spelling_forms(spelling.word_counts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
