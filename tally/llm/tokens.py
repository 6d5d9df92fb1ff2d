"""Token counts under a unigram vocabulary.

A text's pre-tokens are its white-space separated words. A task takes the
distinct ones in alphabetical order, which walks the trie that they form:
the best scores up to each letter of the common prefix with the word before
are already there, so every node is computed once. Counts at the ends of
words are remembered and summed per document; nothing is shuffled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tally.llm.workers import kept_by_worker

#: Words whose counts a worker remembers, at most.
REMEMBERED_WORDS = 1_000_000
_WORD_START = "▁"


class UnigramCounter:
    """Numbers of tokens in the most probable segmentation of words.

    ``pieces`` maps each piece of the vocabulary to its log-probability. A
    character that no piece covers becomes one token per UTF-8 byte. Of
    equally probable segmentations the one with fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float]):
        self._pieces = pieces
        self._longest = max(map(len, pieces), default=1)
        self._unknown = min(pieces.values(), default=0.0) - 10
        self._known: dict[str, int] = {}

    def _count(self, words: Iterable[str]) -> None:
        """Walk the trie of ``words``, keeping the best (score, -tokens) of
        every prefix on the current path."""
        path, last = [(0.0, 0)], ""
        pieces, longest, unknown = self._pieces, self._longest, self._unknown
        for word in sorted(words):
            spelled = _WORD_START + word
            shared = len(os.path.commonprefix([last, spelled]))
            del path[shared + 1:]
            for end in range(shared + 1, len(spelled) + 1):
                size = len(spelled[end - 1].encode("utf-8", "surrogatepass"))
                score, tokens = path[end - 1]
                best = (score + unknown * size, tokens - size)
                for start in range(max(0, end - longest), end):
                    p = pieces.get(spelled[start:end])
                    if p is not None:
                        score, tokens = path[start]
                        if (found := (score + p, tokens - 1)) > best:
                            best = found
                path.append(best)
            last = spelled
            self._known[word] = -path[-1][1]

    def counts(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(words, tokens) of each text."""
        rows = [(t or "").split() for t in texts]
        new = set().union(*rows).difference(self._known)
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known.clear()
            new = set().union(*rows)
        self._count(new)
        known = self._known
        return [(len(row), sum([known[w] for w in row])) for row in rows]


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary. Where the file orders pieces by
    merges instead of giving probabilities, they follow Zipf's law of ranks."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ordered = sorted(usual, key=lambda i: (-model.get_score(i), i))
    if all(model.get_score(i) == round(model.get_score(i)) for i in usual):
        total = math.log(sum(1 / (rank + 3) for rank in range(len(ordered))))
        return {model.id_to_piece(i): -math.log(rank + 3) - total for rank, i in enumerate(ordered)}
    return {model.id_to_piece(i): model.get_score(i) for i in ordered}


@kept_by_worker
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(load_pieces(path))


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """A row per input row: doc_id, n_words and n_tokens of the whole text.
    Only (doc_id, text) are read; null and empty texts count 0."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 2000):
                batch = whole.slice(low, 2000)
                words, tokens = zip(*_counter(vocabulary_path).counts(batch.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                                 ["doc_id", "n_words", "n_tokens"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_words long, n_tokens long")


def default_vocabulary() -> str:
    """The piece vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
