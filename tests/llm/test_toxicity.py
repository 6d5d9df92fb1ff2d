"""Toxicity scores: held-out accuracy, tolerance of altered spellings and the
kernel against a plain double loop. All texts and insults are made up."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import toxicity
from tally.llm.queries import toxicity_scores


def test_kernel_equals_a_plain_count():
    words = ["grumbus", "grum-bus", "bus", "gr", "xyzzy", "GRUMBUS"]

    def vector(word):
        codes, out, norm = [toxicity._CODE[b] for b in word.encode()], {}, 0.0
        for i in range(len(codes)):
            for j in range(i + 1, len(codes)):
                for k in range(j + 1, min(len(codes), i + toxicity.REACH + 1)):
                    if codes[i] and codes[j] and codes[k]:
                        key, weight = (codes[i], codes[j], codes[k]), toxicity.GAP_WEIGHT ** (k - i - 2)
                        out[key] = out.get(key, 0) + weight
                        norm += weight * weight
        return out, max(norm, 1e-9) ** 0.5

    got = toxicity._text_similarities(pa.array(words), tuple(words))
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            (u, m), (v, n) = vector(a), vector(b)
            want = sum(x * v.get(k, 0) for k, x in u.items()) / m / n
            assert got[i, j] == pytest.approx(want if want >= toxicity.LEAST_SIMILARITY else 0, abs=1e-4)


def test_inserted_characters_stay_toxic():
    rnd = random.Random(3)
    clean = ["table", "window", "river", "garden", "paper", "yellow", "seven", "morning"]
    texts, labels = [], []
    for i in range(400):
        words = rnd.choices(clean, k=12)
        if i % 4 == 0:
            words[rnd.randrange(12)] = rnd.choice(["grumbus", "floxnard"])
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    model = toxicity.fit(texts, labels)
    score = model.scores(pa.array(["a table by the river", "you gru-mbus", "you f.loxnard there", None, ""]))
    assert (score >= 0.5).tolist() == [False, True, True, False, False]


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_one_class_gives_its_share(labels):
    score = toxicity.fit(["some text"] * len(labels), labels).scores(pa.array(["some text", None]))
    assert np.allclose(score, (sum(labels) + 1) / (len(labels) + 2))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    english = spark.read.parquet(f"{folder}/documents.parquet").where("lang = 'en'")
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").join(english.select("doc_id"), "doc_id")
    bad, caught, wrong, n = rows.agg(F.sum("toxic"), F.sum(F.expr("toxic * predicted")),
                                     F.sum(F.expr("(1 - toxic) * predicted")), F.count("*")).first()
    assert caught >= 0.85 * bad and wrong <= 0.01 * (n - bad)


def test_held_out_accuracy_in_other_languages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    others = spark.read.parquet(f"{folder}/documents.parquet").where("lang != 'en'")
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").join(others.select("doc_id"), "doc_id")
    bad, caught, wrong, n = rows.agg(F.sum("toxic"), F.sum(F.expr("toxic * predicted")),
                                     F.sum(F.expr("(1 - toxic) * predicted")), F.count("*")).first()
    assert caught >= 0.8 * bad and wrong <= 0.05 * (n - bad)


def test_odd_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, "", 5.0), (None, "word " * 40_000, None)],
                                 "doc_id long, text string, score double")
    rows = toxicity.score_toxicity(docs, toxicity.fit(["a bad word", "fine"] * 5, [1, 0] * 5)).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 1] and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit([], [])).count() == 0


def test_choosing_beginnings_takes_no_memory_for_every_text():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(2000)]
    texts = [" ".join(rng.sample(words, 200)) for _ in range(500)]

    def peak(texts):
        tracemalloc.start()
        toxicity._choose_beginnings(pa.array(texts), np.arange(len(texts)) % 2.0, ("grumbus",))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(texts * 4) < 1.5 * peak(texts)
