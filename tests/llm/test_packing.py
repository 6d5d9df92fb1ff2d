"""Packing: ids equal the tokenizer's own, sequences are gapless and full, and
every placement is the tightest one."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tally.llm import packing


@lru_cache
def _tokenizers():
    path = packing.default_tokenizer()
    return Tokenizer.from_file(path), packing.WordTokenizer(path)


def test_ids_and_sequences(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    # invented odd texts: controls, special token names, composed and split accents
    odd = [(10**6, "", "x"), (10**6, None, "x"), (None, "a\x1cb\tc!\x85! é É <|endoftext|>'s don't ΣΑΣ", "x"), (10**6 + 1, "ab1 " * 30_000, "x")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).withColumnRenamed("lang", "piece")
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    want = []
    for r in docs.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
        want += [(r.doc_id, i, at, len(ids[at:at + 2048]), crc32(ids[at:at + 2048].tobytes()))
                 for i, at in enumerate(range(0, len(ids), 2048))]
    got = packing.pack_documents(docs, packing.default_tokenizer()).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.01 * -(-sum(r.length for r in got) // 2048) + 1


def test_known_words_are_forgotten_safely(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5)
    tokenizer = packing.WordTokenizer(packing.default_tokenizer())
    first = tokenizer.encode(["one two three", "four"])
    tokenizer.encode(["five six seven eight nine ten"])
    assert tokenizer.encode(["one two three", "four"]) == first


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text(st.sampled_from("aZİßÅŉŀ\u0301.,!?'-1 \nΣǅ"), max_size=12), max_size=4))
def test_any_text_gets_the_ids_of_the_tokenizer(texts):
    plain, own = _tokenizers()
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts + ["TAKSİ."]]
    assert own.encode(texts + ["TAKSİ."]) == want


@settings(max_examples=500, deadline=None)
@given(st.text(st.characters(max_codepoint=0x180), max_size=12), st.text("aÉß'<|>[]()%$-_ ", max_size=8))
def test_letters_and_punctuation_get_the_ids_of_the_tokenizer(start, end):
    plain, own = _tokenizers()
    words = [start + end, "".join(filter(str.isalpha, start)) + end, f"<|endoftext|>{end}"]
    want = [np.array(plain.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert own.encode(words) == want


def test_every_letter_of_the_short_way_gets_the_ids_of_the_tokenizer():
    plain, own = _tokenizers()
    words = [before + chr(c) + after for c in range(0x181) for before in ("", "ab") for after in ("", "cd", "%)")]
    assert own.encode(words) == [np.array(plain.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]


def test_plain_words_are_only_merged(monkeypatch):
    """Normalizing and splitting cost most of a short word's time."""
    own, whole = packing.WordTokenizer(packing.default_tokenizer()), []
    encode = own._encode_new
    monkeypatch.setattr(own, "_encode_new", lambda part: whole.append(part) or encode(part))
    own.encode(["Quarterly figures (unaudited): Zwölf Wörter, élève; quarterly, 40%"])
    assert sorted(whole) == sorted(["(unaudited", "):", ",", ";", "40%"])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_best_fit_equals_a_scan_of_all_sequences(lengths):
    lengths = sorted(lengths, reverse=True)
    free = []
    sequence, offset = packing.best_fit(np.array(lengths, np.int64), 40)
    for length, s, o in zip(lengths, sequence, offset):
        fitting = [f for f in free if f >= length]
        assert 40 - o == (min(fitting) if fitting else 40)
        if s == len(free):
            free.append(40)
        assert free[s] == 40 - o
        free[s] -= length


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), packing.default_tokenizer()).count() == 0
