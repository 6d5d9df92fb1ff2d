"""Removal of repeated passages by content-defined chunks.

A gear hash rolls over the last 32 bytes. Text is cut where the hash is
smaller than at all places within 32 bytes, so cuts depend on nearby text
only: after an insertion, the following chunks are the same again. Chunks are
33 bytes or longer, about 65 on average; a shorter text is one chunk. Chunks
that an earlier document or place holds are removed where they make up a run of
``LEAST_RUN`` bytes or a whole text, so of equal texts only the first stays. A
shorter run is an ordinary phrase, a heading or a footer, and stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrays import constants, span_hashes, text_blocks
from tally.llm.repeats import without_runs

REACH = 32
LEAST_RUN = 100
_GEAR = constants(256, 53).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash at each byte: the sum of the last 32 bytes' gear values, each
    shifted left by its distance."""
    return _rolled(_GEAR[data])


def _rolled(out: np.ndarray) -> np.ndarray:
    for step in (1, 2, 4, 8, 16):
        older = out[:-step] << np.uint32(step)
        out = out.copy()
        out[step:] += older
    return out


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of a block of texts start. Every text starts one, and
    no chunk starts within a character. Cuts depend on their own text only,
    so equal texts have equal chunks."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = np.arange(len(data)) + REACH * (text + 1)  # texts stand REACH places apart
    n = len(data) + REACH * len(offsets)
    gear = np.zeros(n, np.uint32)
    gear[place] = _GEAR[data]
    hashes = _rolled(gear)[place].astype(np.int64)
    hashes[:-1][(data[1:] & 0xC0) == 0x80] = 1 << 40
    around = np.full(n, 1 << 41)
    around[place] = hashes
    least, width = around, 1
    while width < REACH:  # minimum of REACH neighbours
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    lowest = (hashes < least[place - REACH]) & (hashes < least[place + 1]) & (hashes < 1 << 40)
    cuts = np.flatnonzero(lowest) + 1
    own = text[cuts - 1]
    cuts = cuts[(cuts - offsets[own] > REACH) & (offsets[own + 1] - cuts > REACH)]
    return np.unique(np.concatenate([cuts, offsets[:-1][np.diff(offsets) > 0]]))


def _chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            start = chunk_starts(data, offsets)
            end = np.append(start[1:], len(data))[:len(start)]
            text = np.searchsorted(offsets, start, "right") - 1
            digests = (span_hashes(constants(256, seed)[data], start, end).view(np.int64) for seed in (59, 61))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row + text)), pa.array(start - offsets[text]), pa.array(end - start),
                 *map(pa.array, digests)], ["doc_id", "start", "length", "one", "two"])


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Chunks that also occur earlier, by doc_id and then by place: doc_id,
    start and length in bytes, and first_id, the document that holds the first
    occurrence. Rows without doc_id and null texts have none."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(
        _chunk_rows, f"doc_id {kind}, start long, length long, one long, two long")
    first = (chunks.groupBy("one", "two").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    return (chunks.join(first, ["one", "two"]).where(F.struct("doc_id", "start") > F.col("first"))
            .select("doc_id", "start", "length", F.col("first.doc_id").alias("first_id")))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` without runs of repeated chunks.

    Returns a row per input row: doc_id, n_bytes, spans (removed runs: start and
    length in bytes) and text, what remains. Takes (doc_id, text) and ignores
    other columns; a null text becomes empty. Rows that repeat a doc_id must
    repeat its text; they count as one."""
    return without_runs(docs, repeated_chunks(docs), LEAST_RUN).select(
        "doc_id", "n_bytes", "spans", F.decode("kept", "UTF-8").alias("text"))
