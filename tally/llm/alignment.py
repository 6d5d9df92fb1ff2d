"""Alignment of two tokenizers: which tokens of one cover the same bytes as
which tokens of the other, and in how many documents each pair meets.

Both tokenizers cut every text into pieces of the same bytes. Places where both
cut divide a text into groups; tokens whose byte ranges overlap are linked.
Most groups hold one token of each side with equal bytes. An array made once
gives every id its partner of equal bytes, so such pairs need no pair at all:
they are counted in vectors as long as the vocabulary. Only the other pairs
are shuffled to be counted. The most frequent of them, a bounded number, are
then looked up in each task, and the rest are joined.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.arrays import text_blocks
from tally.llm.storage import stored
from tally.llm.workers import kept_by_worker

#: Linked pairs of unequal tokens whose counts every task holds, at most.
HELD_PAIRS = 1 << 20
#: How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Aligner:
    """Two tokenizers, a byte-level one given by its ranks (A) and a
    SentencePiece model (B), and tables of their tokens' bytes."""

    def __init__(self, ranks_path: str, model_path: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        with open(ranks_path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=model_path)
        self.size_a, self.size_b = max(ranks.values()) + 1, self._b.get_piece_size()
        self._bytes_b, partner = [], {}
        for i in range(self.size_b):
            piece = self._b.id_to_piece(i)
            self._bytes_b.append(bytes([int(piece[3:-1], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode())
            if not self._b.is_control(i) and not self._b.is_unknown(i) and not (self._b.is_byte(i) and self._bytes_b[i] in partner):
                partner[self._bytes_b[i]] = i
        self._length_a, self.same = np.zeros(self.size_a, np.int64), np.full(self.size_a, -1)
        for token, i in ranks.items():
            self._length_a[i], self.same[i] = len(token), partner.get(token, -1)
        self._length_b = np.array([len(b) for b in self._bytes_b])
        # an id's text with what follows it: the next id of its side, or the end of the side
        self._spelled = np.array([f"{i}{end}" for size, ends in ((self.size_a, ",|"), (self.size_b, ",;"))
                                  for end in ends for i in range(size)], object)

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides, or none where B doesn't give the text back."""
        if not text:
            return [], []
        b = self._b.encode(text, num_threads=1)
        if b"".join([self._bytes_b[i] for i in b]) != b" " + text.encode():
            return [], []
        return self._a.encode_ordinary(" " + text), b

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """For each text: tokens of A, of B, groups, the groups' digest, and the
        distinct linked pairs (A id * size of B + B id) with their numbers."""
        rows = [self.tokens(t) for t in texts]
        a, b = (np.array([i for row in rows for i in row[side]], np.int64) for side in (0, 1))
        first_a, first_b = (np.cumsum([0] + [len(row[side]) for row in rows]) for side in (0, 1))
        end_a, end_b = np.cumsum(self._length_a[a]), np.cumsum(self._length_b[b])
        start_a, start_b = end_a - self._length_a[a], end_b - self._length_b[b]
        cuts = end_a[np.isin(end_a, end_b, assume_unique=True)]
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        first_group = np.append(group_a, len(cuts))[first_a]

        low = np.searchsorted(end_b, start_a, "right")
        links = np.searchsorted(start_b, end_a, "left") - low
        at = np.repeat(low - np.cumsum(links) + links, links) + np.arange(links.sum())
        pairs = np.repeat(a, links) * self.size_b + b[at]
        first_link = np.append(0, np.cumsum(links))[first_a]

        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        spelled = np.empty(len(a) + len(b), np.int64)
        spelled[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + last_a * self.size_a
        spelled[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * self.size_a + b + last_b * self.size_b
        for i in range(len(rows)):
            digest, begin, end = sha256(), first_a[i] + first_b[i], first_a[i + 1] + first_b[i + 1]
            for part in range(begin, end, 1 << 16):
                text = "".join(self._spelled[spelled[part:min(part + (1 << 16), end)]])
                digest.update((text if part + (1 << 16) < end else text[:-1]).encode())
            yield (first_a[i + 1] - first_a[i], first_b[i + 1] - first_b[i], first_group[i + 1] - first_group[i],
                   digest.hexdigest() if end > begin else "", *np.unique(pairs[first_link[i]:first_link[i + 1]], return_counts=True))


@kept_by_worker
def _aligner(ranks_path: str, model_path: str) -> Aligner:
    return Aligner(ranks_path, model_path)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(np.cumsum([0] + [len(p) for p in parts]), pa.int64()),
                                         pa.array(np.concatenate(parts), kind)).cast(pa.list_(kind))


def _aligned(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Rows of (doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(ranks_path, model_path).align
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                data = data.tobytes()
                found = align([data[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
                n_a, n_b, groups, digests, pairs, times = zip(*found)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(n_a)), *(pa.array(c, pa.int64()) for c in (n_a, n_b, groups)),
                    pa.array([int(t.sum()) for t in times], pa.int64()), pa.array(digests),
                    _lists(pairs, pa.int64()), _lists(times, pa.int32()),
                ], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs array<long>, times array<int>")


def _pair_counts(aligned: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """(pair, a, documents) of every linked pair. A task counts pairs of equal
    tokens in one vector and hands it on at its end; others leave it per batch."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks_path, model_path)
        equal = np.zeros(aligner.size_a, np.int64)

        def out(pairs: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], ["pair", "documents"])
        for batch in batches:
            pairs = batch.column("pairs").flatten().to_numpy(zero_copy_only=False)
            a, b = np.divmod(pairs, aligner.size_b)
            is_equal = aligner.same[a] == b
            equal += np.bincount(a[is_equal], minlength=len(equal))
            yield out(*np.unique(pairs[~is_equal], return_counts=True))
        seen = np.flatnonzero(equal)
        yield out(seen * aligner.size_b + aligner.same[seen], equal[seen])
    size_b = _aligner(ranks_path, model_path).size_b
    return (aligned.select("pairs").mapInArrow(counted, "pair long, documents long")
            .groupBy("pair").agg(F.sum("documents").alias("documents"))
            .withColumn("a", F.floor(F.col("pair") / size_b)))


def _held_pairs(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pairs, ``most`` at most, in order: pair, documents and
    whether that is the highest number of its A id."""
    size = F.floor(F.log2("documents") * 16)
    sizes = sorted(((r.size, r.n) for r in counts.groupBy(size.alias("size")).agg(F.count("*").alias("n")).collect()), reverse=True)
    total = np.cumsum([n for _, n in sizes])
    enough = int(np.searchsorted(total, most, "right"))
    if not enough:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    table = counts.where(size >= sizes[enough - 1][0]).select("pair", "documents", "best").toArrow().sort_by("pair")
    return tuple(table[c].to_numpy() for c in ("pair", "documents", "best"))


def align_tokenizers(docs: DataFrame, ranks_path: str, model_path: str, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """How the tokens of every document align between two tokenizers.

    Takes (doc_id, text) and ignores other columns. Returns a row per input
    row: doc_id; n_a and n_b, the tokens; n_groups; n_links, the pairs of
    overlapping tokens; n_best, those of them that are their A id's most
    widespread; count_sum, the sum over links of how many documents hold the
    pair; and groups_sha256, a digest of the groups' ids. Texts that are null,
    empty or not given back by the model's tokens have no tokens. Rows that
    repeat a doc_id are documents of their own.
    """
    aligned = stored(_aligned(docs, ranks_path, model_path).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(_pair_counts(aligned, ranks_path, model_path), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    counts = stored(counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best")),
                    "best-pairs")
    held = docs.sparkSession.sparkContext.broadcast(_held_pairs(counts, held_pairs))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, documents, best = held.value
        for batch in batches:
            pairs = batch.column("pairs")
            row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy(zero_copy_only=False))
            pairs = pairs.flatten().to_numpy(zero_copy_only=False)
            times = batch.column("times").flatten().to_numpy(zero_copy_only=False)
            at = np.searchsorted(known, pairs)
            hit = np.zeros(len(pairs), bool)
            hit[at < len(known)] = known[at[at < len(known)]] == pairs[at < len(known)]
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row[hit], times[hit] * best[at[hit]])
            np.add.at(sums[1], row[hit], times[hit] * documents[at[hit]])
            left = np.flatnonzero(~hit)
            begin = np.searchsorted(row[left], np.arange(batch.num_rows + 1))
            rest = [left[a:b] for a, b in zip(begin[:-1], begin[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sums[0]), pa.array(sums[1]), _lists([pairs[r] for r in rest], pa.int64()),
                 _lists([times[r] for r in rest], pa.int32())], ["row", "n_best", "count_sum", "pairs", "times"])
    sums = stored(aligned.select("row", "pairs", "times").mapInArrow(
        summed, "row long, n_best long, count_sum long, pairs array<long>, times array<int>"), "held-sums")
    rest = (sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
            .join(counts, F.col("pairs") == F.col("pair")).groupBy("row")
            .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
    total = sums.select("row", "n_best", "count_sum").union(rest).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(total, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def default_tokenizers() -> tuple[str, str]:
    """The byte-level ranks and the piece model in the folder named by
    TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
