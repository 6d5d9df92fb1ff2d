"""The whole pipeline: each stage's decisions take effect on the documents
that the next one sees. Toxic words, credentials and questions are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6)))
    text = lambda n=80: " ".join(word() for _ in range(n))
    question = text(30)
    docs = [(i, text() + (" grumbus" if i % 4 == 0 else "")) for i in range(200)]
    first = docs[1][1]
    docs += [(300, first), (301, first + " once"), (302, text() + " " + question), (303, text() + " token=abcdefgh12"),
             (304, None), (305, ""), (None, text())]
    spark.createDataFrame([(i, t, "en", "made", None) for i, t in docs],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_decisions_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    clean = {i for i in range(200) if i % 4} | {303, 304, 305, None}
    assert kept == [clean | {300, 301, 302}, clean | {302}, clean, clean]
    assert docs.where("doc_id = 303").first().text.endswith(" [secret]")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == clean


def test_empty_and_very_long_documents(spark, folder, tmp_path):
    """No documents give no sequences; long texts pass every stage whole."""
    rnd = random.Random(2)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    long = [(900, " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(150_000))), (901, "x" * 500_000)]
    more = spark.createDataFrame([(i, t, "en", "made", None) for i, t in long], docs.schema)
    for name, table in (("empty", docs.limit(0)), ("long", docs.union(more))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        for other in ("labels", "benchmark"):
            rows = spark.read.parquet(f"{folder}/{other}.parquet")
            (rows.limit(0) if name == "empty" else rows).write.parquet(f"{tmp_path}/{name}/{other}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    pieces = corpus_pipeline.run(spark, f"{tmp_path}/long").where("doc_id >= 900").groupBy("doc_id").agg({"length": "sum"}).collect()
    assert {r[0] for r in pieces} == {900, 901} and all(r[1] > 50_000 for r in pieces)
