"""Token counts against a search over all segmentations."""

from __future__ import annotations

from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm import tokens

PIECES = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.0, "aba": -3.5, "▁ab": -5.0, "ba": -4.5, "é": -6.0}


def brute_force(word):
    @lru_cache(None)
    def best(rest):
        if not rest:
            return 0.0, 0
        size = len(rest[0].encode())
        options = [(best(rest[1:])[0] + size * (min(PIECES.values()) - 10), best(rest[1:])[1] - size)]
        options += [(best(rest[len(p):])[0] + s, best(rest[len(p):])[1] - 1) for p, s in PIECES.items() if rest.startswith(p)]
        return max(options)
    return -best("▁" + word)[1]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abcé", min_size=1, max_size=9), max_size=12))
def test_shared_prefixes_change_nothing(words):
    counter = tokens.UnigramCounter(PIECES)
    assert counter.counts([" ".join(words), None, " ".join(words[::-1])]) == [
        (len(words), sum(map(brute_force, words))), (0, 0), (len(words), sum(map(brute_force, words)))]


def test_documents(spark, monkeypatch):
    rows = [(1, "the same words and the same words"), (1, None), (None, ""), (2, "日本 \n\t"), (3, "word " * 50_000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_words int")
    got = tokens.count_tokens(docs, tokens.default_vocabulary()).collect()
    counter = tokens.UnigramCounter(tokens.load_pieces(tokens.default_vocabulary()))
    assert sorted(map(tuple, got), key=repr) == sorted(((i, *counter.counts([t])[0]) for i, t in rows), key=repr)
    assert counter.counts(["the and"])[0] == (2, 2)
    assert tokens.count_tokens(docs.limit(0), tokens.default_vocabulary()).count() == 0
