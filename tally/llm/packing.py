"""Packing of tokenized documents into training sequences of fixed length by
best-fit decreasing.

Documents are cut only where they exceed a sequence. The pieces are dealt
into groups of a few hundred thousand, and each group is packed by itself:
longest piece first, always into the sequence whose free space fits tightest.
Groups cost at most a few half-filled sequences each, so the total stays as
close to the optimum as one packing of everything would.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored
from tally.llm.workers import kept_by_worker

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 50_000
#: Words whose token ids a worker remembers, at most.
REMEMBERED_WORDS = 400_000
#: Final punctuation that gets tokens of its own. An apostrophe may join letters,
#: and brackets and bars may close a special token's name.
_ENDINGS = "".join(set(string.punctuation) - set("'<|>[]"))


class WordTokenizer:
    """Token ids of texts for a lower-case vocabulary whose tokens never hold
    a space.

    Such a tokenizer gives a text the ids of its space-separated words one
    after the other, so each distinct word is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        letters = [chr(c) for c in range(0x180) if chr(c).isalpha() and len(chr(c).lower()) == 1]
        self._spelling = str.maketrans({c: self._spell(c) for c in letters})  # as the merges know them
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}  # words that are forgotten next unless they return

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if 2 * len(self._known) > REMEMBERED_WORDS:
            self._known, self._before = {}, self._known
        for word in set().union(*words).difference(self._known):
            self._known[word] = self._before.get(word) or self._encode_word(word)
        known = self._known
        return [b"".join([known[w] for w in row]) for row in words]

    def _encode_word(self, word: str) -> bytes:
        """Ids of one word. Case doesn't matter to the vocabulary, and final
        punctuation after a letter gets tokens of its own, so words that
        differ only there share the work."""
        stem = word.rstrip(_ENDINGS)
        if not stem[-1:].isalpha() or not (stem.isascii() or max(stem) <= "\u017f"):
            return self._encode_new(word)
        lower, ending = stem.lower(), word[len(stem):]
        if len(lower) != len(stem):  # a capital that becomes a letter and an accent, which joins the punctuation
            return self._encode_new(word)
        known, before = self._known, self._before
        ids = known.get(lower) or before.get(lower) or (self._encode_letters if lower.isalpha() else self._encode_new)(lower)
        known[lower] = ids
        if not ending:
            return ids
        if ending not in known:
            known[ending] = before.get(ending) or self._encode_new(ending)
        return ids + known[ending]

    def _encode_letters(self, part: str) -> bytes:
        """Ids of lower-case letters up to U+017F. They are never split before
        merging, so the merges alone give the ids."""
        return array("I", [token.id for token in self._merge(part.translate(self._spelling))]).tobytes()

    def _encode_new(self, part: str) -> bytes:
        return array("I", self._tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _spell(self, letter: str) -> str:
        """A letter in the alphabet of the vocabulary, which may be one of bytes."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if normalizer:
            letter = normalizer.normalize_str(letter)
        return "".join(part for part, _ in splitter.pre_tokenize_str(letter)) if splitter else letter


@kept_by_worker
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class OpenSequences:
    """Sequences by free space, with a segment tree that counts how many have
    a free space within each range of values."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, sequence: int, free: int) -> None:
        self._open[free].append(sequence)
        self._change(free, 1)

    def take_tightest(self, least: int) -> tuple[int, int] | None:
        """Remove and return (sequence, free space) with the smallest free
        space of at least ``least``, or None."""
        node = least + self._leaves
        while not self._count[node]:
            while node & 1:  # a right child: its range ends with the parent's
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._change(free, -1)
        return self._open[free].pop(), free

    def _change(self, free: int, by: int) -> None:
        node = free + self._leaves
        while node:
            self._count[node] += by
            node >>= 1


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length; lengths must not increase."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free_space, used = OpenSequences(size), 0
    for i, length in enumerate(lengths.tolist()):
        found = free_space.take_tightest(length)
        if found is None:
            found, used = (used, size), used + 1
        sequence[i], offset[i] = found[0], size - found[1]
        if found[1] > length:
            free_space.put(found[0], found[1] - length)
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in sequences of at most ``size`` tokens.

    A document's ids are those of its text, then one 0; a null or empty text
    is that 0 alone. Only (doc_id, text) are read, and every row is packed,
    also those with repeated or null ids. Returns a row per piece: doc_id,
    piece (from 0), start (ids before it in its document), length, ids_crc32
    (of little-endian 32-bit ids), sequence_id and offset in that sequence.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    arrow_kinds = dict(piece=pa.int32(), start=pa.int64(), length=pa.int64(), ids_crc32=pa.int64())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path).encode
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                rows = []
                for i, ids in enumerate(encode(batch.column("text").to_pylist())):
                    ids += bytes(4)
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at:at + 4 * size]
                        rows.append((i, piece, at // 4, len(part) // 4, crc32(part)))
                row, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, arrow_kinds.values()))],
                    ["doc_id", *arrow_kinds])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = best_fit(table["length"].to_numpy(), size)
        sequence += TaskContext.get().partitionId() << 36
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches()

    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    cut = stored(docs.select("doc_id", "text").mapInArrow(pieces, columns), "pieces")
    groups = -(-cut.count() // PIECES_PER_GROUP) or 1
    return cut.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32")).mapInArrow(
        packed, columns + ", sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
