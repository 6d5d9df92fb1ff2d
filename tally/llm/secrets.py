"""Secrets in texts: assigned credentials, access keys, long hexadecimal
strings, and values near credential words that would be costly to guess.

The guessing cost of a value is the least over all ways to cut it into words,
dates, repeats, keyboard walks and single characters, found by dynamic
programming. A cheap value ("password is required") is everyday text, a
costly one is reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex", "guess")
LEAST_GUESSES = 9.0  # powers of ten

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(r"""(?:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|bearer|login|(?:api|access|private)[_ -]?key)"""
                      r"""(?=["']?(?:\x20+is)?\x20*[:=]?\x20*["']?([^\s"'<>,;]{6}))""", re.I | re.A)
_VALUE_END = re.compile(r"""[\s"'<>,;]|\Z""", re.A)
#: A text without a match has no span of any kind; for a linear-time engine.
_ANY = r"(?i:passw|passphrase|passcode|pwd|secret|token|credential|bearer|login|key)|AKIA|[0-9a-f]{24}"

#: Frequent password words, most frequent first.
COMMON_WORDS = ("password pass admin letmein welcome login monkey dragon master shadow sunshine princess football baseball "
                "superman batman trustno hello freedom whatever secret love summer winter spring autumn test user root guest "
                "default changeme example token key access server database office company computer internet").split()
_RANK = {w: math.log10(i + 2) for i, w in enumerate(COMMON_WORDS)}
_LONGEST_WORD = max(map(len, COMMON_WORDS))
_UNKNOWN_WORD = 5.5  # any other run of letters, as from a list of 300,000 words
_UNKNOWN_LETTERS = 12  # of such a word at most; further letters are guessed one by one
_LEET = str.maketrans("4@310$57!", "aaeiossti")
_DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.S)
_KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT_KEY = {a + b for row in _KEYBOARD for line in (row, row[::-1]) for a, b in zip(line, line[1:])}


def _segments(value: str) -> dict[int, list[tuple[int, float]]]:
    """Cheap segments by end position: (start, power of ten of guesses)."""
    ends: dict[int, list[tuple[int, float]]] = {}
    add = lambda start, end, cost: ends.setdefault(end, []).append((start, cost))
    lower = value.lower()
    plain = lower.translate(_LEET)
    for spelling, extra in ((lower, 0.0), (plain, 0.3)):
        for start in range(len(value)):
            for end in range(start + 3, min(len(value), start + _LONGEST_WORD) + 1):
                if (rank := _RANK.get(spelling[start:end])) is not None:
                    add(start, end, rank + extra + 0.3 * (value[start:end] != lower[start:end]))
    for m in _LETTERS.finditer(value):
        if len(m[0]) > _UNKNOWN_WORD:
            size = min(len(m[0]), _UNKNOWN_LETTERS)
            for start in range(m.start(), m.end() - size + 1):
                add(start, start + size, _UNKNOWN_WORD)
    for m in _DATE.finditer(value):
        add(m.start(), m.end(), 2.1 if len(m[0]) == 4 else 4.6)
    for m in _REPEAT.finditer(value):
        add(m.start(), m.end(), len(m[1]) + math.log10(len(m[0]) / len(m[1])))
    start = 0
    for i in range(1, len(value) + 1):
        if i == len(value) or lower[i - 1:i + 1] not in _NEXT_KEY:
            if i - start >= 3:
                add(start, i, 1.7 + math.log10(i - start))
            start = i
    return ends


def guess_cost(value: str) -> float:
    """Power of ten of the guesses that the cheapest segmentation needs. A
    character outside all segments multiplies the guesses by ten."""
    ends = _segments(value)
    cost = [0.0] * (len(value) + 1)
    for end in range(1, len(value) + 1):
        cost[end] = min([cost[end - 1] + 1.0, *(cost[start] + c for start, c in ends.get(end, ()))])
    return cost[-1]


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then kind. A costly
    value inside another span is not listed again. Values that end at the same
    place are priced once, from the first credential word on: what is cheap as
    a whole stays cheap without its first words."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    base = sorted((start, end) for _, start, end in found)
    at = end = priced = 0
    for m in _CONTEXT.finditer(text):
        start = m.start(1)
        if start >= end:
            end = _VALUE_END.search(text, start).start()
        while at < len(base) and base[at][1] <= start:
            at += 1
        covered = any(s <= start and end <= e for s, e in base[at:at + 3])
        if not covered and end > priced:
            priced = end
            if guess_cost(text[start:end]) >= LEAST_GUESSES:
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    hit = pc.match_substring_regex(texts.fill_null(""), _ANY)
    return [secret_spans(t.as_py()) if h else [] for t, h in zip(texts, hit.to_pylist())]


def find_secrets(docs: DataFrame) -> DataFrame:
    """A row per input row: doc_id and spans, an array of (kind, start, end)
    in code points with exclusive ends. Only (doc_id, text) are read; null
    and empty texts have no spans."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in _spans(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, spans)], ["doc_id", "spans"])
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other
    columns and rows stay as they are."""
    def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
        out, at = [], 0
        for _, start, end in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join(out) + text[at:]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            new = [redacted(t.as_py(), s) if s else t.as_py() for t, s in zip(texts, _spans(texts))]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(new, texts.type))
    return docs.mapInArrow(rows, docs.schema)
