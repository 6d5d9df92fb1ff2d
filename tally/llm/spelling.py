"""Spelling variants: words one letter apart, each tied to its usual form.

Words are counted by built-in expressions. To find all pairs that differ by one
inserted, deleted or replaced letter, every word is sent to four blocks, named
by its first and second half: an edit leaves one half as it is, so near words
meet in a block. A block is indexed by bit slices: for each position and letter,
the set of the words that have it there, one bit a word. Reading a word letter
by letter, sets of the words that agree so far without an error and with one
(aligned, or shifted by one either way) are updated for 64 words at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.storage import stored

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 5
BLOCK_WORDS = 4096

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, noise: int | None = None) -> DataFrame:
    """(word, n) of all runs of Latin letters of six or more, with A-Z in lower
    case, that occur five times or more in the texts of (doc_id, text).

    With ``noise``, one occurrence in about so many loses a letter first, chosen
    by a checksum of doc_id and word: misspellings whose origin is known."""
    words = docs.select("doc_id", F.explode(F.regexp_extract_all(
        "text", F.lit(f"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}"), F.lit(0))).alias("word"))
    words = words.withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))
    if noise:
        drawn = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word").cast("binary"))
        words = words.withColumn("drawn", drawn)
        at = (F.col("drawn") % F.length("word")).cast("int")
        words = words.withColumn("word", F.when(F.col("drawn") % noise != 0, F.col("word")).otherwise(
            F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word"))))
        ).where(F.length("word") >= LEAST_LETTERS)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


class BitSlices:
    """An index of words by one bit set for each position and letter."""

    def __init__(self, words: list[str]):
        self._length = np.array([len(w) for w in words])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), self._length)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(self._length) - self._length, self._length)
        self._known, slice_of = np.unique(place << 32 | codes, return_inverse=True)
        self._slices = self._bits(slice_of, word, len(self._known) + 1)  # the last one is empty
        self._lengths, of_length = np.unique(self._length, return_inverse=True)
        self._of_length = self._bits(of_length, np.arange(len(words)), len(self._lengths) + 1)

    def _bits(self, row: np.ndarray, word: np.ndarray, rows: int) -> np.ndarray:
        out = np.zeros((rows, -(-len(self._length) // 64)), np.uint64)
        np.bitwise_or.at(out, (row, word >> 6), np.uint64(1) << (word & 63).astype(np.uint64))
        return out

    @staticmethod
    def _find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return np.where(known[at] == wanted, at, len(known))

    def near(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a word's number and an indexed word's, one edit apart."""
        length = np.array([len(w) for w in words])
        for size in np.unique(length):
            same = np.flatnonzero(length == size)
            for low in range(0, len(same), 256):
                number = same[low:low + 256]
                codes = np.frombuffer("".join(words[i] for i in number).encode("utf-32-le"), np.uint32)
                query, found = np.nonzero(np.unpackbits(self._one_error(codes.reshape(len(number), size).astype(np.int64)).view(np.uint8),
                                                        axis=1, bitorder="little"))
                yield number[query], found

    def _one_error(self, codes: np.ndarray) -> np.ndarray:
        """For each word of equal length, the set of indexed words one edit away."""
        count, size = codes.shape
        exact = np.full((count, self._slices.shape[1]), ~np.uint64(0))
        replaced, longer, shorter = np.zeros_like(exact), np.zeros_like(exact), np.zeros_like(exact)
        for i in range(size):
            before, here, after = (self._slices[self._find(self._known, (i + shift) << 32 | codes[:, i])] for shift in (-1, 0, 1))
            replaced = replaced & here | exact & ~here  # this letter stands for another
            shorter = shorter & before | exact          # this letter is too much
            longer = (longer | exact) & after           # a letter is missing before this one
            exact = exact & here
        of = lambda n: self._of_length[self._find(self._lengths, np.array([n]))]
        return replaced & of(size) | shorter & of(size - 1) | (longer | exact) & of(size + 1)


def near_words(counts: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, near, near_n) of all pairs of ``counts`` (word, n) that differ by
    one letter, in both directions.

    Where many words share a half, their block is cut into parts, and each pair
    of parts is compared by itself, so no task holds more than two parts."""
    blocks = -(-4 * counts.count() // block_words) or 1
    length, word = F.length("word"), F.col("word")
    # a word takes part as the shorter and as the longer one of a pair; the half is that of the shorter one
    keys = []
    for size, skipped in ((length, 0), (length - 1, 1)):
        half = F.floor(size / 2).cast("int")
        keys += [F.xxhash64(F.lit("start"), size, word.substr(F.lit(1), half)),
                 F.xxhash64(F.lit("end"), size, word.substr(half + 1 + skipped, length))]
    dealt = stored(counts.select("word", "n", F.explode(F.array_distinct(F.transform(
        F.array(*keys), lambda key: F.pmod(key, F.lit(blocks))))).alias("block")), "word-halves")
    parts = dealt.groupBy("block").agg(F.ceil(F.count("*") / (2 * block_words)).alias("parts"))
    cells = (dealt.join(parts, "block").withColumn("own", F.pmod(F.xxhash64("word"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select("block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "word", "n"))

    def pairs(key: tuple, cell: pa.Table) -> pa.Table:
        own = cell["own"].to_numpy()
        one, two = (cell.take(pa.array(np.flatnonzero(own == part.as_py()))).combine_chunks() for part in key[1:])
        out = [pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})]
        if one.num_rows and two.num_rows:
            for query, at in BitSlices(one["word"].to_pylist()).near(two["word"].to_pylist()):
                a, b = two.take(pa.array(query)), one.take(pa.array(at))
                out += [pa.table({"word": x["word"], "near": y["word"], "near_n": y["n"]}) for x, y in ((a, b), (b, a))]
        return pa.concat_tables(out)
    return cells.groupBy("block", "low", "high").applyInArrow(pairs, "word string, near string, near_n long").distinct()


def spelling_forms(counts: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The usual form of every word of ``counts`` (word, n; no word twice).

    Returns word, its form or null, the root that following forms from word to
    word ends at (the word itself without a form), n, n_near, the number of words
    one letter away, and form_n. A word's form is the most frequent word one
    letter away, the first in code-point order of equally frequent ones, if it is
    at least five times as frequent as the word."""
    counts = stored(counts.select("word", "n"), "word-counts")
    near = near_words(counts, block_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    usual = -F.col("top.less") >= FORM_RATIO * F.col("n")
    forms = stored(counts.join(near, "word", "left").select(
        "word", F.when(usual, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("top.less")).alias("form_n")), "word-forms")
    # each step doubles the way; frequencies grow fivefold with each form, so a few steps reach every root
    ways = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = stored(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                           F.col("next").isNotNull().alias("moved")), "word-roots")
        if ways.where("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return forms.join(ways.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
