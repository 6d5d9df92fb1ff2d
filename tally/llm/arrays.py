"""Texts of an Arrow batch as NumPy arrays: bytes, words and hashes.

Tasks work on blocks of whole texts of about half a megabyte, so memory stays
bounded by the longest text and the arrays stay in the CPU's cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    base = np.full(n + 1, _BASE, np.uint64)
    inverse = np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


def text_blocks(texts: pa.Array | pa.ChunkedArray,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets) for runs of whole texts of
    about ``block_bytes``; null texts are empty. Offsets start at 0."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


class Words:
    """Words of a block of texts: runs of bytes other than ``separators``.

    ``start`` and ``end`` are byte positions in the block, ``text`` the row
    of each word within the block, ``first`` the word number at which each
    text starts (one more entry than texts).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray):
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = separator[data]
        inner = ~gap[1:-1]
        begins = inner & gap[:-2]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] |= inner[cuts]
        ends = inner & gap[2:]
        ends[cuts - 1] |= inner[cuts - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span, equal for equal contents
    wherever they stand. ``values`` are 64-bit numbers, one per position."""
    size = max(BLOCK_BYTES, 1 << int(len(values)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and where each
    text's runs start. A text with fewer words has one run of all its words,
    a text without words has none."""
    weight = constants(size, 7)
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], runs) + np.repeat(first[:-1], runs)
    length = np.repeat(np.minimum(count, size), runs)
    out = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for i in range(size):
        out += np.where(i < length, padded[at + i] * weight[i], np.uint64(0))
    return mix(out), begin


#: ASCII white space: space and the controls from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def lower_word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of each text with A-Z in
    lower case, and the word number at which each text starts."""
    words = Words(data, offsets, WHITE_SPACE)
    return span_hashes(constants(256, 3)[_LOWER][data], words.start, words.end), words.first
