"""Toxicity scores from a support vector machine with a string kernel.

Two words are similar when they share subsequences of three letters, with
gaps allowed and discounted, so an insult with inserted characters stays
close to its plain spelling. A text is described by how close its nearest
word comes to each of a few dozen landmark words (a Nystroem projection of
the kernel) and by how many of its words begin like words that toxic texts
use more often, which tells where no single word does. A linear support
vector machine separates these descriptions. The model is fitted on a bounded number of labelled texts;
scoring reads whole texts and needs no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrays import WHITE_SPACE, Words, constants, span_hashes, text_blocks
from tally.llm.workers import kept_by_worker

#: Labelled texts that a model is fitted on, at most.
TRAINING_TEXTS = 6000
LANDMARKS = 64
#: Word beginnings whose share of a text's words counts, at most.
BEGINNINGS = 64
BEGINNING_BYTES = range(2, 8)
#: Training texts that hold a beginning, at least.
LEAST_TEXTS = 20
#: Beginnings of texts that are held before they are added up, about.
HELD_BEGINNINGS = 1 << 18
#: A subsequence spans at most this many characters beyond its first one.
REACH = 5
GAP_WEIGHT = 0.8
#: Kernel values below this count as no similarity.
LEAST_SIMILARITY = 0.5

# 1-26 are letters in either case, 27-30 bytes of other scripts, 0 the rest.
_CODE = np.zeros(256, np.int64)
_CODE[65:91] = _CODE[97:123] = np.arange(1, 27)
_CODE[128:] = 27 + np.arange(128) % 4
_NO_LETTER = _CODE == 0
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_PAIRS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(position, subsequence number, weight) of each triple of letters.
    Words are ``REACH`` zeros apart, so no triple joins two of them."""
    last = len(codes) - REACH
    for a, b in _PAIRS:
        one, two, three = codes[:last], codes[a:last + a], codes[b:last + b]
        at = np.flatnonzero((one > 0) & (two > 0) & (three > 0))
        yield at, (one[at] * 32 + two[at]) * 32 + three[at], GAP_WEIGHT ** (b - 2)


def _spaced(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' codes with zeros between them, and the word of each place."""
    length = end - start
    begin = np.cumsum(length + REACH) - length - REACH
    word = np.repeat(np.arange(len(start)), length)
    out = np.zeros(int((length + REACH).sum()) + REACH, np.int64)
    owner = np.repeat(np.arange(len(start) + 1), np.append(length + REACH, REACH))
    inner = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    out[begin[word] + inner] = codes[start[word] + inner]
    return out, owner


@kept_by_worker
def _landmark_table(landmarks: tuple[str, ...]) -> np.ndarray:
    """Weight of each subsequence number in each landmark, of unit length."""
    table = np.zeros((32 ** 3, len(landmarks)), np.float32)
    for i, word in enumerate(landmarks):
        codes = np.concatenate([_CODE[np.frombuffer(word.encode(), np.uint8)], np.zeros(REACH, np.int64)])
        norm = 0.0
        for at, number, weight in _subsequences(codes):
            np.add.at(table[:, i], number, weight)
            norm += weight * weight * len(at)
        table[:, i] /= max(norm, 1e-9) ** 0.5
    return table


def _word_similarities(codes: np.ndarray, start: np.ndarray, end: np.ndarray,
                       landmarks: tuple[str, ...]) -> np.ndarray:
    """Kernel value of each word with each landmark, low values as 0."""
    table = _landmark_table(landmarks)
    most = table.max(axis=1)
    out = np.zeros((len(start), len(landmarks)), np.float32)
    for low in range(0, len(start), 20_000):
        part = slice(low, low + 20_000)
        spaced, owner = _spaced(codes, start[part], end[part])
        count = owner[-1]
        norm = np.zeros(count)
        words, numbers, weights = [], [], []
        for at, number, weight in _subsequences(spaced):
            norm += weight * weight * np.bincount(owner[at], minlength=count)[:count]
            hit = most[number] > 0
            words.append(owner[at[hit]])
            numbers.append(number[hit])
            weights.append(np.full(len(words[-1]), weight, np.float32))
        word = np.concatenate(words)
        # words that stay too far even from the best landmark of each subsequence drop out early
        bound = np.bincount(word, np.concatenate(weights) * most[np.concatenate(numbers)], minlength=count)[:count]
        enough = bound >= 0.999 * LEAST_SIMILARITY * np.sqrt(norm)
        keep = enough[word]
        word, number, weight = word[keep], np.concatenate(numbers)[keep], np.concatenate(weights)[keep]
        if len(word):
            order = np.argsort(word, kind="stable")
            word, number, weight = word[order], number[order], weight[order]
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sums = np.add.reduceat(table[number] * weight[:, None], first, axis=0)
            out[low + word[first]] = sums / np.sqrt(norm[word[first]])[:, None]
    out[out < LEAST_SIMILARITY] = 0
    return out


def _text_similarities(texts: pa.ChunkedArray | pa.Array, landmarks: tuple[str, ...]) -> np.ndarray:
    """For each text and landmark, the kernel value of the nearest word."""
    out = np.zeros((len(texts), len(landmarks)), np.float32)
    for row, data, offsets in text_blocks(texts):
        codes = _CODE[data]
        words = Words(data, offsets, WHITE_SPACE)
        if not len(words.start):
            continue
        _, first, number = np.unique(span_hashes(constants(32, 5)[codes], words.start, words.end),
                                     return_index=True, return_inverse=True)
        near = _word_similarities(codes, words.start[first], words.end[first], landmarks)
        at = np.flatnonzero(near.any(axis=1)[number])
        if len(at):
            begin = np.flatnonzero(np.diff(words.text[at], prepend=-1))
            out[row + words.text[at[begin]]] = np.maximum.reduceat(near[number[at]], begin, axis=0)
    return out


def _beginnings(texts: pa.ChunkedArray | pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, beginning, words of that text) of each word and length, by
    block. A beginning is its bytes in lower case as one number."""
    for row, data, offsets in text_blocks(texts):
        words = Words(data, offsets, _NO_LETTER)
        count = np.diff(words.first)
        start, left, text = words.start, words.end - words.start, words.text
        key = np.zeros(len(start), np.int64)
        for i in range(BEGINNING_BYTES.stop - 1):
            long = left > i
            start, left, text, key = start[long], left[long], text[long], key[long]
            key = key << 8 | _LOWER[data[start + i]]
            if i + 1 in BEGINNING_BYTES:
                yield row + text, key, count[text]


def _beginning_shares(texts: pa.ChunkedArray | pa.Array, chosen: tuple[int, ...]) -> np.ndarray:
    """Root of the share of each text's words that have each beginning."""
    out = np.zeros((len(texts), len(chosen)))
    order = np.argsort(chosen)
    known = np.array(chosen, np.int64)[order]
    for text, key, count in _beginnings(texts):
        at = np.minimum(np.searchsorted(known, key), len(known) - 1)
        hit = known[at] == key
        np.add.at(out, (text[hit], order[at[hit]]), 1 / count[hit])
    return 5 * np.sqrt(out)


def _add_up(names: np.ndarray, sums: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Add (beginning, share, toxic) of more texts to each beginning's sums:
    roots of shares and shares, both in toxic and in clean texts, and texts."""
    key, share, toxic = map(np.concatenate, zip(*found))
    root = np.sqrt(share)
    more = root * toxic, root * (1 - toxic), share * toxic, share * (1 - toxic), np.ones(len(key))
    names, number = np.unique(np.concatenate([names, key]), return_inverse=True)
    return names, np.stack([np.bincount(number, np.concatenate(both), len(names)) for both in zip(sums, more)])


def _choose_beginnings(texts: pa.Array, label: np.ndarray, landmarks: tuple[str, ...]) -> tuple[int, ...]:
    """Beginnings whose shares are higher in toxic texts, by how far the mean
    roots of both classes are apart in standard errors. Those of a single
    landmark are left out: they stand for that word, which the kernel finds."""
    n1, n0 = max(label.sum(), 1), max(len(label) - label.sum(), 1)
    names, sums, found = np.zeros(0, np.int64), np.zeros((5, 0)), []
    for text, key, count in _beginnings(texts):
        order = np.lexsort((key, text))
        text, key, count = text[order], key[order], count[order]
        first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(key) != 0))[:len(key)])
        share = np.diff(np.append(first, len(key))) / count[first]
        found.append((key[first], share, label[text[first]]))
        if sum(len(keys) for keys, _, _ in found) >= HELD_BEGINNINGS:
            names, sums = _add_up(names, sums, found)
            found = []
    if found:
        names, sums = _add_up(names, sums, found)
    if not len(names):
        return ()
    root1, root0, share1, share0, held = sums
    a, b = root1 / n1, root0 / n0
    error = (share1 / n1 - a * a) / n1 + (share0 / n0 - b * b) / n0
    apart = np.where(held >= LEAST_TEXTS, (a - b) / np.sqrt(np.maximum(error, 1e-9)), 0)
    own, uses = np.unique(np.concatenate([key for _, key, _ in _beginnings(pa.array(landmarks))]), return_counts=True)
    apart[np.isin(names, own[uses == 1])] = 0
    best = np.argsort(-apart, kind="stable")[:BEGINNINGS]
    return tuple(names[best[apart[best] > 2]].tolist())


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words and word beginnings with their weights, and the offset,
    in a decision value whose logistic function is the probability."""
    landmarks: tuple[str, ...]
    weights: tuple[float, ...]
    offset: float
    beginnings: tuple[int, ...] = ()
    beginning_weights: tuple[float, ...] = ()

    def scores(self, texts: pa.ChunkedArray | pa.Array) -> np.ndarray:
        value = np.full(len(texts), self.offset)
        if self.landmarks:
            value += _text_similarities(texts, self.landmarks) @ np.array(self.weights)
        if self.beginnings:
            value += _beginning_shares(texts, self.beginnings) @ np.array(self.beginning_weights)
        return 1 / (1 + np.exp(-np.clip(value, -500, 500)))


def fit(texts: Sequence[str | None], toxic: Sequence[int]) -> ToxicityModel:
    """Fit a model on texts in memory. With labels of one class only, the
    score is that class's smoothed share for every text."""
    label = np.asarray(toxic, float)
    share = (label.sum() + 1) / (len(label) + 2)
    prior = float(np.log(share / (1 - share)))
    landmarks = _choose_landmarks(texts, label)
    if not landmarks or not 0 < label.sum() < len(label):
        return ToxicityModel((), (), prior)
    near = _text_similarities(pa.array(texts, pa.string()), landmarks).astype(float)
    # Nystroem: whiten by the landmarks' own kernel matrix
    own = _text_similarities(pa.array(landmarks), landmarks).astype(float)
    values, vectors = np.linalg.eigh((own + own.T) / 2 + 1e-2 * np.eye(len(own)))
    project = vectors / np.sqrt(np.maximum(values, 1e-2))
    beginnings = _choose_beginnings(pa.array(texts, pa.string()), label, landmarks)
    shares = _beginning_shares(pa.array(texts, pa.string()), beginnings) if beginnings else np.zeros((len(near), 0))
    x = np.column_stack([near @ project, shares, np.ones(len(near))])
    w = _squared_hinge(x, 2 * label - 1)
    slope, offset = _logistic(x @ w, label)
    n = project.shape[1]
    return ToxicityModel(landmarks, tuple(slope * (project @ w[:n])), float(slope * w[-1] + offset),
                         beginnings, tuple(slope * w[n:-1]))


def _choose_landmarks(texts: Sequence[str | None], label: np.ndarray) -> tuple[str, ...]:
    """Words that tell the classes apart best, by the signed root of their
    likelihood ratio; a quarter speaks for the clean class."""
    seen = {0: Counter(), 1: Counter()}
    for text, toxic in zip(texts, label):
        seen[int(toxic)].update({w.strip(".,;:!?\"'()").lower() for w in (text or "").split()})
    n1, n0 = max(label.sum(), 1), max(len(label) - label.sum(), 1)
    ranked = []
    for word in seen[0].keys() | seen[1].keys():
        a, b = seen[1][word], seen[0][word]
        if a + b >= 4 and 3 <= len(word) <= 40:
            p, q = (a + .5) / (n1 + 1), (b + .5) / (n0 + 1)
            ranked.append(((a * np.log(p / q) if p > q else -b * np.log(q / p)), word))
    ranked.sort()
    clean = [w for s, w in ranked[:LANDMARKS // 4] if s < 0]
    return tuple([w for s, w in ranked[::-1][:LANDMARKS - len(clean)] if s > 0] + clean)


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Primal Newton steps of a linear support vector machine."""
    w = np.zeros(x.shape[1])
    keep = np.eye(len(w)) / cost
    for _ in range(50):
        inside = y * (x @ w) < 1
        new = np.linalg.solve(keep + x[inside].T @ x[inside], x[inside].T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _logistic(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make decision values probabilities."""
    x = np.column_stack([value, np.ones(len(value))])
    w = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (label - p) - 1e-3 * w)
        w = w + np.clip(step, -5, 5)
    return float(max(w[0], 0)), float(w[1])


def held_out(doc_id: str = "doc_id"):
    """Whether a row's label is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on ``texts`` labelled documents at most, chosen by a hash of their
    ids from those that are not held out. Labels are (doc_id, toxic 0 or 1);
    null ids, null labels and labels without a document are left out."""
    chosen = (labels.select("doc_id", "toxic").where("toxic in (0, 1) and doc_id is not null").where(~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id", "text")).select("text", "toxic").collect())
    return fit([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """A row per input row: doc_id and score, the probability that the whole
    text is toxic. Only (doc_id, text) are read; null and empty texts get the
    score of a text without any known word."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")), pa.float64())],
                                             ["doc_id", "score"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column("text")) < threshold))
    return docs.mapInArrow(kept, docs.schema)
