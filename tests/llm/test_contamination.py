"""Benchmark passages in documents, plain and re-parameterised. The texts and
questions are made up."""

from __future__ import annotations

import random

from tally.llm.contamination import benchmark_matches

QUESTION = ("A train leaves the old station with 120 people and Maria counts 35 km before the next stop, "
            "where 120 more people board. How far did Maria travel by then?")


def matches(spark, docs, items):
    docs = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(i, t, 7) for i, t in items], "item_id long, text string, doc_id int")
    return {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()}


def filler(seed, n=300):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6))) for _ in range(n))


def test_plain_and_changed_questions(spark):
    changed = QUESTION.replace("120", "77").replace("35 km", "12 miles").replace("Maria", "Ahmed")
    uneven = QUESTION.replace("120", "77", 1).replace("Maria", "Ahmed", 1)
    other = QUESTION.replace("people", "sheep").replace("counts", "sees").replace("far", "long").replace("old", "new")
    docs = [(1, filler(1) + ". " + QUESTION + " " + filler(2)), (2, filler(3) + "\n" + changed), (3, uneven), (4, other),
            (5, filler(5)), (6, None), (7, ""), (None, QUESTION), (8, QUESTION.upper()), (8, QUESTION), (9, "12 " * 50_000)]
    # a question whose equal slots became different still shares no window with all of them
    got = matches(spark, docs, [(10, QUESTION), (11, None), (12, "too short a text"), (13, "5 6 7 8 9 10 11"), (None, filler(5))])
    assert {(1, 10), (2, 10), (8, 10)} <= got
    assert {d for d, _ in got} <= {1, 2, 3, 8}


def test_slots_must_agree(spark):
    item = "if you add 12 apples and 12 pears then how many fruits are there"
    docs = [(1, item.replace("12", "40")), (2, item.replace("12", "40", 1)), (3, item)]
    assert matches(spark, docs, [(1, item)]) == {(1, 1), (3, 1)}


def test_short_items_match_whole(spark):
    item = "the seven silver birds sing at dawn"
    docs = [(1, filler(1) + " " + item + " " + filler(2)), (2, "the seven silver birds sing at noon"), (3, item)]
    assert matches(spark, docs, [(4, item), (3, item)]) == {(1, 3), (1, 4), (3, 3), (3, 4)}


def test_items_of_numbers_and_quoted_items(spark):
    items = [(1, "What is 12 + 7 * 3 - 4"), (2, "What is the capital of France?"), (3, "Minutes of the last town meeting")]
    docs = [(1, "so: What is 12 + 7 * 3 - 4 then"), (2, 'she asked, "What is the capital of France?" and left'),
            (3, "What is 13 + 7 * 3 - 4"), (4, "the 5 minutes of the last town meeting"), (5, "he knows Paris is the capital of France")]
    assert matches(spark, docs, items) == {(1, 1), (2, 2), (4, 3)}


def test_items_of_one_template_are_all_found(spark):
    other = QUESTION.replace("120", "77").replace("Maria", "Ahmed")
    assert matches(spark, [(1, other), (2, filler(2))], [(5, QUESTION), (9, other)]) == {(1, 5), (1, 9)}


def test_passages_of_many_items(spark):
    items = [(i, filler(100 + i, 40)) for i in range(30)]
    docs = [(i, filler(i) + " " + " ".join(items[i % 30][1].split()[5:25]) + " " + filler(i + 1)) for i in range(60)]
    docs += [(i, filler(i)) for i in range(200, 260)]
    assert matches(spark, docs, items) == {(i, i % 30) for i in range(60)}


def test_counts_equal_those_of_all_windows(spark):
    """Plain words without numbers or names: every run of 13 words is compared."""
    rnd = random.Random(4)
    items = [(i, filler(300 + i, rnd.choice([5, 9, 13, 14, 40]))) for i in range(25)]
    docs = []
    for i in range(150):
        words = filler(600 + i, rnd.randint(0, 50)).split()
        for _ in range(rnd.randint(0, 2)):
            source = rnd.choice(items)[1].split()
            a = rnd.randrange(len(source))
            words += source[a if rnd.random() < 0.5 else 0:rnd.randint(a, 45)] + filler(900 + i, 3).split()
        docs.append((i, " ".join(words)))
    runs = lambda text, n: {tuple(text.split()[i:i + n]) for i in range(len(text.split()) - n + 1)}
    want = {(d, i): len(shared) for d, text in docs for i, item in items
            if (shared := runs(text, min(13, len(item.split()))) & runs(item, min(13, len(item.split()))))}
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.n_windows for r in got.collect()} == want and len(want) > 30


def test_empty_tables(spark):
    assert matches(spark, [], [(1, QUESTION)]) == matches(spark, [(1, QUESTION)], []) == set()
