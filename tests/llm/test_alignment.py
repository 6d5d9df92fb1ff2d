"""Token alignment against a plain count over all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tally.llm import alignment
from tests.conftest import same_bag

# invented odd texts
ODD = [None, "", " ", "  two  spaces\n\n\tand tabs ", "aaaaaaaaaaaaaaaa aaa", "▁ is a space to one side only", "é ﬁ 漢字 🙂 x",
       "<|endoftext|> <s> <0x41>", "plain words stand here", "plain words stand here", "\x00\x85 ", "the the the", "x" * 200_000]


def _bytes_a(entry, table):
    return bytes(table[c] for c in entry)


def plain(rows, folder):
    """Every pair of tokens of a text, by their byte ranges."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    a_side = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    out, links, holders = [], [], defaultdict(set)
    for n, (doc_id, text) in enumerate(rows):
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        spans = []
        for ids, spell in ((a, lambda i: _bytes_a(a_side.id_to_token(i), table)),
                           (b, lambda i: bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i)
                            else b_side.id_to_piece(i).replace("▁", " ").encode())):
            parts, end = [spell(i) for i in ids], 0
            if b"".join(parts) != (" " + text).encode() if text else False:
                a, b = [], []
            spans.append([(end, end := end + len(p), i) for p, i in zip(parts, ids)])
        if not a:
            spans = [[], []]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        side = lambda s, low, high: ",".join(str(i) for _, e, i in spans[s] if low < e <= high)
        groups = ";".join(f"{side(0, low, high)}|{side(1, low, high)}" for low, high in zip([0, *cuts], cuts)) if len(cuts) < 10_000 else None
        low, mine = 0, []
        for s, e, i in spans[0]:
            while spans[1][low][1] <= s:
                low += 1
            j = low
            while j < len(spans[1]) and spans[1][j][0] < e:
                mine.append((i, spans[1][j][2]))
                j += 1
        for link in mine:
            holders[link].add(n)
        links.append(mine)
        out.append((doc_id, len(a), len(b), len(cuts), len(mine),
                    None if groups is None else hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    highest = defaultdict(int)
    for (i, _), held in holders.items():
        highest[i] = max(highest[i], len(held))
    return [(*row[:5], sum(len(holders[l]) == highest[l[0]] for l in mine), sum(len(holders[l]) for l in mine), row[5])
            for row, mine in zip(out, links)]


@pytest.mark.parametrize("held", [0, 300, alignment.HELD_PAIRS])
def test_equals_a_count_over_all_pairs(spark, held):
    rows = list(enumerate(ODD[:-1])) + [(None, "no id"), (3, "id of another row")]
    given_docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("doc_id", "text")
    rows += [tuple(r) for r in given_docs.collect() if len(r.text or "") < 1000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, pairs int")
    got = alignment.align_tokenizers(docs, *alignment.default_tokenizers(), held_pairs=held).collect()
    assert same_bag([tuple(r) for r in got], plain(rows, os.environ["TOKENIZER_DIR"]))


def test_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, ODD[-1] + " word" * 200_000)], "doc_id long, text string")
    row = alignment.align_tokenizers(docs, *alignment.default_tokenizers()).first()
    assert row.n_a > 200_000 and row.n_links >= max(row.n_a, row.n_b)
    assert alignment.align_tokenizers(docs.limit(0), *alignment.default_tokenizers()).count() == 0


ALIGNER = None


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("ab '.\n\t  1é"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=20), max_size=4))
def test_ranks_give_the_ids_of_the_vocabulary(texts):
    global ALIGNER
    if ALIGNER is None:
        whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        whole.encode_special_tokens = True
        ALIGNER = whole, alignment.Aligner(*alignment.default_tokenizers())
    whole, own = ALIGNER
    for text in texts:
        a, b = own.tokens(text)
        assert a == (whole.encode(" " + text, add_special_tokens=False).ids if b else [])
