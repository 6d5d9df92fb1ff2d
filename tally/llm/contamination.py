"""Benchmark decontamination by templates.

Numbers, names and units become typed placeholders, so a question whose
numbers or names were changed keeps its template. Windows of a document's
template are joined by hash with those of the benchmark; a match counts when
equal slots of one side are equal on the other (a question about "3 ... 3"
doesn't match "4 ... 5").

A bit map of fixed size, filled from all benchmark windows, goes to the tasks
that read the documents, so only windows that may match are shuffled. It
holds for any benchmark; a larger one lets more windows through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrays import Words, constants, mix, span_hashes, text_blocks

WINDOW_WORDS = 13
#: Benchmark texts shorter than a window match as a whole from this length on.
LEAST_WORDS = 5
#: Share of a window's words that are not placeholders, at least. Windows with
#: fewer match by their words as they stand.
LEAST_LITERAL = 0.5
FILTER_BITS = 1 << 23

UNITS = ("mm cm m km inch inches foot feet mile miles mg g kg ton tons ounce ounces pound pounds ml l litre litres "
         "liter liters s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
         "percent cent cents dollar dollars euro euros").split()

_SPACE, _DROPPED, _KEPT = 0, 1, 2
_KIND = np.full(256, _DROPPED, np.int8)
_KIND[[32, *range(9, 14)]] = _SPACE
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = _KEPT
_IS_SPACE = _KIND == _SPACE
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?:\n"))
_LETTER_VALUES = constants(256, 23)
_NUMBER, _NAME, _UNIT, _AS_IT_STANDS = constants(4, 29)


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    words = Words(data, offsets, _IS_SPACE)
    return words, span_hashes(_LETTER_VALUES[data], words.start, words.end)


_unit_bytes = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
_UNIT_HASHES = np.sort(_hash_words(_unit_bytes, np.array([0, len(_unit_bytes)]))[1])


def _template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per word the template hash and the slot value (0: not a slot), the word
    number at which each text starts, and per word its own hash and whether it
    is a unit or a name after other words. Punctuation is left out."""
    lower = data.copy()
    lower[(data >= 65) & (data <= 90)] += 32
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    lower[accented] += 32  # capital letters of Latin-1 in UTF-8
    kept = np.flatnonzero(_KIND[data] != _DROPPED)
    words, value = _hash_words(lower[kept], np.searchsorted(kept, offsets))
    if not len(value):
        return value, value, words.first, value, value > 0, value > 0
    begin, last = kept[words.start], kept[words.end - 1]
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    number = digits[last + 1] > digits[begin]
    after_number = np.concatenate([[False], number[:-1]])
    may_be_unit = np.isin(value, _UNIT_HASHES) & ~number
    unit = after_number & may_be_unit
    ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data])])
    opens = np.ones(len(value), bool)  # the first word of a text or sentence
    opens[1:] = ends[begin[1:]] > ends[last[:-1]]
    opens[words.first[:-1][words.first[:-1] < len(value)]] = True
    capital = data[begin] != lower[begin]
    capital |= (data[begin] == 0xC3) & (data[np.minimum(begin + 1, len(data) - 1)] != lower[np.minimum(begin + 1, len(data) - 1)])
    shouted = data[last] != lower[last]  # words in capitals are not names
    may_be_name = capital & ~shouted & ~number
    name = may_be_name & ~opens
    slot = np.where(number | name | unit, value | np.uint64(1), np.uint64(0))
    return np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value), slot, words.first, value, may_be_unit, may_be_name


def _windows(data: np.ndarray, offsets: np.ndarray, size: int,
             bits: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, window hash, slot pattern) of the windows of ``size`` template
    words; with a bit map, of those in it. What a window's first word is
    depends on the text before it, which a quotation changes, so with a bit
    map the window is looked up with each reading of that word."""
    template, slot, first, value, unit, name = _template(data, offsets)
    runs = np.maximum(np.diff(first) - size + 1, 0)
    text = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[text]
    weight = constants(size, 7)
    slots = np.concatenate([[0], np.cumsum(slot > 0)])
    filled = slots[at + size] - slots[at + 1]
    most = size * (1 - LEAST_LITERAL)
    rest, plain = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    crowded = np.flatnonzero(filled + 1 > most)
    for i in range(1, size):
        rest += template[at + i] * weight[i]
        plain[crowded] += value[at[crowded] + i] * weight[i]
    plain[crowded] += value[at[crowded]] * weight[0] + _AS_IT_STANDS

    own, marked = template[at], value[at] | np.uint64(1)
    readings = [(np.arange(len(at)), own, slot[at])]
    if bits is not None:
        for other, differs, filler in ((value[at], (slot[at] > 0) & (own != _NUMBER), np.zeros_like(marked)),
                                       (np.full_like(own, _UNIT), unit[at] & (own != _UNIT), marked),
                                       (np.full_like(own, _NAME), name[at] & (own != _NAME), marked)):
            which = np.flatnonzero(differs)
            readings.append((which, other[which], filler[which]))
    which, opening, opening_slot = map(np.concatenate, zip(*readings))
    literal = filled[which] + (opening_slot > 0) > most
    hashes = mix(np.where(literal, plain[which], rest[which] + opening * weight[0]))
    if bits is not None:
        keep = (bits[(hashes % np.uint64(FILTER_BITS) >> np.uint64(6)).astype(np.int64)] >> (hashes & np.uint64(63))) & np.uint64(1) > 0
        which, hashes, opening_slot, literal = which[keep], hashes[keep], opening_slot[keep], literal[keep]
    text, at = text[which], at[which]
    pattern = np.zeros(len(at), np.uint64)
    weight = iter(constants(size * size, 31))
    for i in range(size):
        a = slot[at + i] if i else opening_slot
        for j in range(i + 1, size):
            pattern += np.where((a == slot[at + j]) & (a > 0), next(weight), np.uint64(0))
    pattern[literal] = 0
    return text, hashes, pattern


def _window_rows(id_column: str, sizes: tuple[int, ...] | None = None, bits: np.ndarray | None = None):
    """A task function from (id, text) to distinct (id, size, hash, pattern).
    Without ``sizes`` each text takes the window size that suits its length."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                used = sizes
                if sizes is None:
                    length = np.diff(_template(data, offsets)[2])
                    own = np.minimum(length, WINDOW_WORDS)
                    used = [n for n in np.unique(own) if n >= LEAST_WORDS]
                for n in used:
                    text, hashes, pattern = _windows(data, offsets, int(n), bits)
                    if sizes is None:
                        fits = own[text] == n
                        text, hashes, pattern = text[fits], hashes[fits], pattern[fits]
                    if len(text):
                        yield pa.RecordBatch.from_arrays([
                            batch.column(id_column).take(pa.array(row + text)), pa.array(np.full(len(text), n, np.int32)),
                            pa.array(hashes.view(np.int64)), pa.array(pattern.view(np.int64))],
                            [id_column, "size", "window", "pattern"])
    return rows


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or a passage of one.

    Takes docs (doc_id, text) and benchmark (item_id, text); other columns are
    ignored. Returns a row per pair: doc_id, item_id and n_windows, how many
    different template windows of 13 words they share. A window that several
    items have counts for each of them. Items of 5 to 12 words must occur whole; shorter
    ones, null and empty texts match nothing, nor do rows without an id.
    Windows that are mostly numbers and names must occur word for word.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    owned = (benchmark.where("item_id is not null").select("item_id", "text")
             .mapInArrow(_window_rows("item_id"), f"item_id {kind}, size int, window long, pattern long").distinct())
    # windows of the same items are counted together, so items are joined to few rows
    word = F.xxhash64("item_id")
    items = owned.groupBy("size", "window", "pattern").agg(F.struct(
        F.count("*").alias("n"), F.sum(word.bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftrightunsigned(word, 32)).alias("high")).alias("owners"))
    place = F.pmod(F.shiftrightunsigned("window", 6), F.lit(FILTER_BITS // 64))
    set_bits = (items.groupBy(place.alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(window & 63 as int))")).alias("bits"))
                .collect())  # FILTER_BITS / 64 rows at most
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    for r in set_bits:
        bits[r.place] = np.uint64(r.bits & 0xFFFFFFFFFFFFFFFF)
    sizes = tuple(sorted(r[0] for r in items.select("size").distinct().collect()))  # 9 at most
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _window_rows("doc_id", sizes, bits), f"doc_id {kind}, size int, window long, pattern long")
    shared = (found.join(items, ["size", "window", "pattern"]).groupBy("doc_id", "owners")
              .agg(F.count_distinct("size", "window", "pattern").alias("n_windows")))
    members = owned.join(items, ["size", "window", "pattern"]).select("owners", "item_id").distinct()
    return shared.join(members, "owners").groupBy("doc_id", "item_id").agg(F.sum("n_windows").alias("n_windows"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages, with all
    columns. Rows without doc_id stay."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
