"""Token counts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton lists every vocabulary piece found in a text; a pass
over the end positions keeps, for each, the best score and the number of pieces
that reach it. Ties are broken as the tokenizer breaks them: of equal scores the
piece that starts first wins, and an unknown character, which costs
``UNKNOWN_PENALTY`` more than the worst piece, only counts where no piece covers
that character alone. Unknown characters count as their UTF-8 bytes.

A byte-pair file ranks its pieces by merge order, which says nothing about how
likely they are. The scores are therefore learnt: the logarithm of each piece's
share of all pieces in the documents, as the file's own tokenizer cuts them.

Pieces hold a space only at their start, so scores add up word by word and a
repeated word's count is looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from newsdesk.llm.word_cache import WordCache

UNKNOWN_PENALTY = 10.0
SPACE = "▁"
_WORDS = re.compile(r"[ ▁]+[^ ▁\n]*|[^ ▁\n]+|\n")


def learn_scores(docs: DataFrame, model: str) -> np.ndarray:
    """Log probability of every piece of a SentencePiece file, from its occurrences in all texts of ``docs``.

    Each piece gets one extra occurrence, so none is impossible. Scores are
    rounded to a binary fraction, which keeps their sums exact in any order.
    """
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_file=model)
        counts = np.zeros(pieces.vocab_size(), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                texts = filter(None, batch.column("text").slice(first, 100).to_pylist())
                counts += np.bincount(np.fromiter(chain.from_iterable(map(pieces.encode, texts)), np.int64), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["piece", "n"])

    counts = np.ones(SentencePieceProcessor(model_file=model).vocab_size())
    for piece, n in docs.select("text").mapInArrow(occurrences, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect():
        counts[piece] += n
    return np.round(np.log(counts / counts.sum()) * (1 << 20)) / (1 << 20)


def vocabulary(model: str, scores: np.ndarray) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece file with their ``scores``, without control, unknown and byte pieces."""
    pieces = SentencePieceProcessor(model_file=model)
    return [(pieces.id_to_piece(i), float(scores[i])) for i in range(pieces.vocab_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]


class Counter:
    """Counts the pieces of texts under a vocabulary of (piece, score)."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self._matches = ahocorasick.Automaton()
        for piece, score in pieces:
            self._matches.add_word(piece, (len(piece), score))
        self._matches.make_automaton()
        self._unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self._words = WordCache(self._count_word)

    def _count_word(self, word: str) -> int:
        word = word.replace(" ", SPACE)
        best: list[tuple[float, int]] = [(0.0, 0)]
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, match in self._matches.iter(word):
            found[last].append(match)
        for last, matches in enumerate(found):
            score, count = -float("inf"), 0
            alone = False
            for length, piece_score in sorted(matches, reverse=True):
                before, pieces = best[last + 1 - length]
                alone |= length == 1
                if before + piece_score > score:
                    score, count = before + piece_score, pieces + 1
            before, pieces = best[last]
            if not alone and before + self._unknown > score:
                score, count = before + self._unknown, pieces + len(word[last].encode())
            best.append((score, count))
        return best[-1][1]

    def count(self, text: str) -> int:
        """Number of pieces of ``text`` with a space put in front; 0 for an empty text."""
        return sum(map(self._words.__getitem__, _WORDS.findall(" " + text))) if text else 0


@lru_cache(maxsize=2)
def counter(model: str, scores: bytes) -> Counter:
    """One counter for each vocabulary and Python worker."""
    return Counter(vocabulary(model, np.frombuffer(scores)))


def token_count(text: Column, model: str, scores: np.ndarray) -> Column:
    """Number of tokens of ``text`` under a SentencePiece file's pieces with ``scores``; null counts as empty."""
    packed = scores.tobytes()

    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counter(model, packed).count
        for texts in columns:
            yield pa.array([count(own.as_py() or "") for own in texts], pa.int64())

    counted.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(counted, "long")(text)
