"""Removal of byte strings of 100 bytes or more that occurred before.

Every start of a 100-byte string belongs to the anchor within it: the 32
bytes with the smallest hash. Equal strings have equal anchors wherever they
stand, so strings are compared only among those of one anchor:

1. Anchors are counted. A bit map of fixed size of those that occur more than
   once goes to the tasks; all other text is done.
2. Neighbouring starts of one anchor form a span. Of equal spans, known by two
   hashes, all but the first repeat it. Their bytes stay where they are.
3. Only where an anchor has different spans are their bytes shuffled. They are
   indexed in blocks of a few megabytes. From a suffix
   array's Burrows-Wheeler transform, intervals are extended backwards level
   by level, which yields common prefixes by increasing length. At 100 the
   extension stops: neighbours without a shorter common prefix are repeats.
4. An anchor with very many different spans (the edge of a common passage) is
   resolved by hashes of its single strings, which spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrays import constants, mix, span_hashes, text_blocks
from tally.llm.storage import stored

LEAST_BYTES = 100
ANCHOR_BYTES = 32
FILTER_BITS = 1 << 25
INDEX_BYTES = 4 << 20
#: Different spans of one anchor that one task compares, at most.
SPANS_PER_ANCHOR = 10_000

_VALUES = constants(256, 41)
_SEGMENT = 1 << 22  # starts handled at once; their positions fit in 24 bits


def _spans(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text, start in the block, number of starts, anchor hash) of each span."""
    width = LEAST_BYTES - ANCHOR_BYTES + 1
    for base in range(0, len(data) - LEAST_BYTES + 1, _SEGMENT):
        part = data[base:base + _SEGMENT + LEAST_BYTES - 1]
        at = np.arange(len(part) - ANCHOR_BYTES + 1)
        anchors = span_hashes(_VALUES[part], at, at + ANCHOR_BYTES)
        low = (anchors & np.uint64(0xFFFFFFFFFF000000)) | at.astype(np.uint64)
        reach = 1
        while reach < width:  # minimum of ever wider windows
            step = min(reach, width - reach)
            low = np.minimum(low[:len(low) - step], low[step:])
            reach += step
        anchor = (low & np.uint64(0xFFFFFF)).astype(np.int64)
        start = np.arange(len(anchor)) + base
        text = np.searchsorted(offsets, start, "right") - 1
        inside = start + LEAST_BYTES <= offsets[text + 1]
        start, text, anchor = start[inside], text[inside], anchor[inside]
        if len(start):
            new = np.ones(len(start), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            yield text[first], start[first], np.diff(np.append(first, len(start))), anchors[anchor[first]]


def _in_filter(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = (hashes % np.uint64(FILTER_BITS) >> np.uint64(6)).astype(np.int64)
    return (bits[place] >> (hashes & np.uint64(63))) & np.uint64(1) > 0


def _pieces(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The byte strings at ``start`` as one Arrow array."""
    ends = np.cumsum(length)
    index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[index])])


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column("text")):
            for _, _, _, anchor in _spans(data, offsets):
                anchor, count = np.unique(anchor, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(count > 1)], ["anchor", "again"])


def _span_rows(bits: np.ndarray, with_bytes: bool):
    """Rows (doc_id, start, starts, anchor, content hash[, bytes]) of spans
    whose anchor is in the bit map."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                for text, start, starts, anchor in _spans(data, offsets):
                    keep = _in_filter(anchor, bits)
                    text, start, starts, anchor = text[keep], start[keep], starts[keep], anchor[keep]
                    base = start[0] if len(start) else 0
                    part = data[base:(start[-1] + starts[-1] + LEAST_BYTES - 1) if len(start) else 0]
                    content = mix(span_hashes(_VALUES[part], start - base, start - base + starts + LEAST_BYTES - 1) ^ anchor)
                    columns = [batch.column("doc_id").take(pa.array(row + text)), pa.array(start - offsets[text]),
                               pa.array(starts), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
                    names = ["doc_id", "start", "starts", "anchor", "content"]
                    if with_bytes:
                        columns.append(_pieces(data, start, starts + LEAST_BYTES - 1))
                        names.append("bytes")
                    yield pa.RecordBatch.from_arrays(columns, names)
    return rows


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. A 0 ends a suffix; equal suffixes keep
    the order of their positions."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key, alive = np.zeros(n, np.uint64), np.ones(n, bool)
    for i in range(8):
        key = (key << np.uint64(8)) | np.where(alive, padded[i:i + n], np.uint64(0))
        alive &= padded[i:i + n] > 0
    order = np.argsort(key)
    new = np.ones(n, bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[n] = 0
    zeros = np.flatnonzero(text == 0)
    stop = np.append(zeros, n)[np.searchsorted(zeros, np.arange(n))]  # the end of each suffix
    depth = 8
    while True:
        # all suffixes of a group end together, so a group goes on or is equal throughout
        rows = np.flatnonzero(~(new & np.append(new[1:], True)))
        going = order[rows] + depth <= stop[order[rows]]
        if not going.any():
            break
        rows = rows[going]
        at = order[rows]
        key = (rank[at].astype(np.uint64) << np.uint64(32)) | rank[at + depth].astype(np.uint64)
        sort = np.argsort(key)
        order[rows] = at = at[sort]
        new[rows] = changed = np.append(True, key[sort[1:]] != key[sort[:-1]])
        rank[at] = np.maximum.accumulate(np.where(changed, rows, 0))
        depth *= 2
    at = order[rows]
    order[rows] = at[np.argsort((rank[at] << 32) | at)]
    return order


def repeated_neighbours(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Whether each suffix shares ``least`` bytes with the one before it in
    order, by breadth-first backward extension.

    Two neighbours that start with the same byte share one byte more than the
    suffixes after that byte do. Rows whose common prefix became known in the
    last level therefore settle rows of the next level: those whose interval
    of equal preceding bytes they split.
    """
    n = len(text)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = text[order - 1]  # the Burrows-Wheeler transform
    target = place[order - 1]
    by_byte = np.argsort(before, kind="stable")
    previous = np.full(n, -1)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    first = text[order]
    settled = np.ones(n, bool)
    settled[1:] = first[1:] != first[:-1]
    settled |= first == 0  # separators share nothing
    level = np.flatnonzero(settled)
    jumps = np.flatnonzero((previous >= 0) & (previous != np.arange(n) - 1) & ~settled[target])
    for _ in range(1, least):
        inner = level[previous[level] == level - 1]
        low, high = np.searchsorted(level, previous[jumps], "right"), np.searchsorted(level, jumps, "right")
        found = np.concatenate([target[inner], target[jumps[high > low]]])
        found = np.sort(found[~settled[found]])
        found = found[np.diff(found, prepend=-1) > 0]
        settled[found] = True
        jumps = jumps[~settled[target[jumps]]]
        level = found
        if not len(level):
            break
    return ~settled


def _later_starts(doc: np.ndarray, start: np.ndarray, starts: np.ndarray, content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(span, start within it) of every string that also starts earlier in
    one of the other spans. ``doc`` numbers documents in order of their ids."""
    length = starts + LEAST_BYTES  # with a separator
    begin = np.cumsum(length) - length
    text = np.zeros(int(length.sum()), np.uint8)
    span = np.repeat(np.arange(len(starts)), length)
    offset = np.arange(len(text)) - begin[span]
    text[offset < length[span] - 1] = np.frombuffer(b"".join(content.to_pylist()), np.uint8) + np.uint8(1)  # UTF-8 has no byte 255
    order = suffix_array(text)
    repeated = repeated_neighbours(text, order, LEAST_BYTES)
    group = np.cumsum(~repeated)
    inside = offset[order] < starts[span[order]]
    order, group = order[inside], group[inside]
    at = span[order]
    when = (doc[at] << 40) + start[at] + offset[order]
    sort = np.lexsort((when, group))
    later = np.zeros(len(order), bool)
    later[1:] = group[sort[1:]] == group[sort[:-1]]
    # the same place may be in two spans of a repeated row; it isn't earlier than itself
    earliest = np.minimum.reduceat(when[sort], np.flatnonzero(~later)) if len(sort) else when
    later &= when[sort] > np.repeat(earliest, np.diff(np.append(np.flatnonzero(~later), len(sort)))) if len(sort) else later
    found = order[sort[later]]
    return span[found], offset[found]


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among rows sorted by anchor, in blocks of whole anchors."""
    waiting: list[pa.RecordBatch] = []

    def resolve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor = table["anchor"].to_numpy()
        alone = np.diff(anchor, prepend=anchor[:1] - 1) != 0
        alone &= np.append(alone[1:], True)
        table = table.filter(pa.array(~alone))  # an anchor with one span only has copies of it
        if not table.num_rows:
            return
        ids = table["doc_id"].combine_chunks()
        doc = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1].astype(np.int64)
        start = table["start"].to_numpy()
        span, offset = _later_starts(doc, start, table["starts"].to_numpy(), table["bytes"])
        if len(span):
            sort = np.lexsort((offset, span))
            span, offset = span[sort], offset[sort]
            new = np.ones(len(span), bool)
            new[1:] = (span[1:] != span[:-1]) | (offset[1:] != offset[:-1] + 1)
            first = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [table["doc_id"].take(pa.array(span[first])).combine_chunks(), pa.array(start[span[first]] + offset[first]),
                 pa.array(np.diff(np.append(first, len(span))))], ["doc_id", "start", "starts"])

    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) >= INDEX_BYTES:
            table = pa.Table.from_batches(waiting)
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
            low = 0
            while cut - low > 0:
                high = min(cut, low + max(1, int(INDEX_BYTES / (table.nbytes / table.num_rows))))
                high = int(np.searchsorted(anchor, anchor[high - 1], "right"))
                yield from resolve(table.slice(low, high - low))
                low = high
            waiting = table.slice(cut).to_batches()
    if waiting:
        yield from resolve(pa.Table.from_batches(waiting))


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per 100-byte string: two hashes and the place."""
    for batch in batches:
        for low in range(0, batch.num_rows, 5000):
            part = batch.slice(low, 5000)
            starts = part.column("starts").to_numpy()
            length = starts + LEAST_BYTES - 1
            data = np.frombuffer(b"".join(part.column("bytes").to_pylist()), np.uint8)
            span = np.repeat(np.arange(len(starts)), starts)
            offset = np.arange(len(span)) - np.repeat(np.cumsum(starts) - starts, starts)
            at = (np.cumsum(length) - length)[span] + offset
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(span)), pa.array(part.column("start").to_numpy()[span] + offset),
                 *(pa.array(span_hashes(constants(256, seed)[data], at, at + LEAST_BYTES).view(np.int64)) for seed in (43, 47))],
                ["doc_id", "start", "one", "two"])


def _bit_map(anchors: DataFrame) -> np.ndarray:
    """A bit map of fixed size that has the bit of every row of (anchor)."""
    place = F.shiftrightunsigned("anchor", 6).bitwiseAND(FILTER_BITS // 64 - 1).cast("int")
    set_bits = (anchors.groupBy(place.alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits"))
                .toArrow())  # FILTER_BITS / 64 rows at most
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[set_bits["place"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    return bits


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Runs (doc_id, start, starts) of byte positions at which a 100-byte
    string starts that also starts earlier: in a document of smaller doc_id,
    or before in the same one. Rows without doc_id are left out."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    again = (docs.mapInArrow(_anchor_counts, "anchor long, again boolean").groupBy("anchor")
             .agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again"))
    columns = f"doc_id {kind}, start long, starts long, anchor long, content long"
    places = stored(docs.mapInArrow(_span_rows(_bit_map(again), False), columns), "span-places")
    # all but the first of equal spans repeat it
    contents = stored(places.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")),
                      "span-contents")
    copies = (places.join(contents.where("n > 1").drop("n"), ["anchor", "content"])
              .where(F.struct("doc_id", "start") > F.col("first")).select("doc_id", "start", "starts"))

    # only different spans of one anchor need their bytes
    differing = contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    spans = docs.mapInArrow(_span_rows(_bit_map(differing), True), columns + ", bytes binary")
    spans = stored(spans.groupBy("anchor", "content", "starts", "bytes").agg(F.min(F.struct("doc_id", "start")).alias("first"))
                   .select("anchor", "content", "starts", "bytes", "first.*"), "spans")
    common = stored(spans.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > SPANS_PER_ANCHOR).select("anchor"), "common-anchors")
    found = f"doc_id {kind}, start long, starts long"
    indexed = (spans.join(common, "anchor", "left_anti").select("anchor", "doc_id", "start", "starts", "bytes")
               .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_index_blocks, found))
    single = spans.join(common, "anchor", "left_semi").mapInArrow(_single_strings, f"doc_id {kind}, start long, one long, two long")
    earliest = single.groupBy("one", "two").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = (single.join(earliest, ["one", "two"]).where(F.struct("doc_id", "start") > F.col("first"))
             .select("doc_id", "start", F.lit(1).cast("long").alias("starts")))
    return copies.union(indexed).union(edges)


def without_runs(docs: DataFrame, runs: DataFrame, least: int = 0) -> DataFrame:
    """Cut byte runs (doc_id, start, length) out of docs (doc_id, text).

    Runs may overlap and touch; what they merge to stays if it is shorter than
    ``least`` bytes and not the whole text. Returns a row per input row: doc_id, n_bytes,
    spans (array of the merged runs) and kept, the remaining bytes."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("runs"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                sizes, removed, kept = [], [], []
                for text, found in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                    data, merged = (text or "").encode(), []
                    for start, end in sorted((r["start"], r["start"] + r["length"]) for r in found or ()):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                    merged = [m for m in merged if m[1] - m[0] >= least or m == [0, len(data)]]
                    edges = [0, *(x for m in merged for x in m), len(data)]
                    sizes.append(len(data))
                    removed.append([{"start": a, "length": b - a} for a, b in merged])
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, spans),
                                                  pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])
    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,length:long>>, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents without the bytes that earlier text holds in strings of 100
    bytes or more.

    Takes (doc_id, text) and ignores other columns. Overlaps count, and all
    strings are judged on the input. Returns a row per input row: doc_id,
    n_bytes, spans (array of removed runs: start, length in bytes), and kept,
    the remaining bytes (which may cut a character of several bytes). A null
    text is empty. A row without doc_id keeps its text and removes none of
    others. Rows that repeat a doc_id must repeat its text; they count as one.
    """
    return without_runs(docs, repeated_starts(docs).select(
        "doc_id", "start", (F.col("starts") + LEAST_BYTES - 1).alias("length")))
