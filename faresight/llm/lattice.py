"""Probability of words summed over all ways to cut them into pieces of a fixed vocabulary.

A word begins with a blank and is a path through its bytes; every piece found at a place is a step.
The forward recursion adds up the probability of all paths in log space, for many words at once
and for several sets of piece probabilities side by side. Single bytes are pieces too, so each
word has a path. The backward recursion gives how often each piece is expected in a word, from
which piece probabilities are fitted to a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.words import PIECE_BYTES, span_hashes

VOCABULARY = "piece_bpe_32k.model"


def vocabulary_pieces(path: str) -> list[bytes]:
    """The distinct pieces of a sentencepiece file in lower case with a blank for a word's start, after the 256 bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))
    found = dict.fromkeys(bytes([b]) for b in range(256))
    for piece in plain:
        data = piece.replace("▁", " ").encode("utf-8").lower()
        if b" " not in data[1:]:
            found[data] = None
    return list(found)


class Lattice:
    """Finds the pieces of a vocabulary in words and runs both recursions over them."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        self.size = len(vocabulary)
        self.lengths = sorted({len(p) for p in vocabulary})
        ends = np.cumsum([len(p) for p in vocabulary])
        starts = np.concatenate([[0], ends[:-1]])
        hashes = span_hashes(np.frombuffer(b"".join(vocabulary), np.uint8), starts, ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    def steps(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Every piece in every word: its start and end among all places, its number, and its end within the word; ordered by the last two."""
        data = np.frombuffer(b"".join(b" " + w for w in words), np.uint8)
        size = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
        word_end = np.cumsum(size)
        left = np.repeat(word_end, size) - np.arange(len(data))
        found = []
        for length in self.lengths:
            at = np.flatnonzero(left >= length)
            if not len(at):
                break
            hashes = span_hashes(data, at, at + length)
            good = self.maybe[hashes >> np.uint64(44)]
            at, hashes = at[good], hashes[good]
            place = np.minimum(np.searchsorted(self.hashes, hashes), self.size - 1)
            good = self.hashes[place] == hashes
            found.append(np.stack([at[good], np.full(good.sum(), length), self.order[place[good]]]))
        start, length, piece = np.concatenate(found, 1)
        word = np.searchsorted(word_end, start, "right")
        # a place before each byte and one after each word
        return start + word, start + word + length, piece, start + length - (word_end - size)[word], word_end + np.arange(len(words)), word_end - size + np.arange(len(words))

    def forward(self, words: list[bytes], log_p: np.ndarray) -> np.ndarray:
        """Log probability of each word under each column of log_p."""
        if not words:
            return np.zeros((0, log_p.shape[1]))
        start, end, piece, reach, last, first = self.steps(words)
        return self._forward(start, end, piece, reach, first, last, log_p)[last]

    @staticmethod
    def _forward(start, end, piece, reach, first, last, log_p):
        total = np.full((last[-1] + 1, log_p.shape[1]), -np.inf)
        total[first] = 0
        order = np.lexsort((end, reach))
        start, end, piece, reach = start[order], end[order], piece[order], reach[order]
        cuts = np.flatnonzero(np.concatenate([[True], reach[1:] != reach[:-1], [True]]))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            into = end[a:b]
            new = np.flatnonzero(np.concatenate([[True], into[1:] != into[:-1]]))
            total[into[new]] = np.logaddexp.reduceat(total[start[a:b]] + log_p[piece[a:b]], new, axis=0)
        return total

    def expected(self, words: list[bytes], times: np.ndarray, log_p: np.ndarray) -> np.ndarray:
        """Expected number of each piece in the words, each word counted `times` times; log_p has one column."""
        if not words:
            return np.zeros(self.size)
        start, end, piece, reach, last, first = self.steps(words)
        before = self._forward(start, end, piece, reach, first, last, log_p)[:, 0]
        # the same recursion from the other end
        word = np.searchsorted(last, start)
        back = last[word] - start
        after = self._forward(end, start, piece, back, last, np.array([last[-1]]), log_p)[:, 0]
        share = np.exp(before[start] + log_p[piece, 0] + after[end] - before[last][word])
        return np.bincount(piece, share * times[word], self.size)


def in_runs(words: list[bytes], most: int = PIECE_BYTES // 8) -> Iterator[slice]:
    """Runs of words of limited total size (one word at least)."""
    begin = size = 0
    for k, word in enumerate(words):
        if size and size + len(word) > most:
            yield slice(begin, k)
            begin, size = k, 0
        size += len(word) + 1
    if words:
        yield slice(begin, len(words))


def fit_pieces(words: DataFrame, vocabulary: list[bytes], groups: int = 1, rounds: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of every piece, a column for each group, fitted by expectation-maximisation.

    words: word (binary), group (int from 0), times (long). The driver gets one sum per piece and group.
    Also returns how many pieces each group's words are expected to have.
    """
    p = np.array([1 / 4.0 ** len(piece) for piece in vocabulary])
    log_p = np.log(np.repeat((p / p.sum())[:, None], groups, 1))
    for _ in range(rounds):
        state = words.sparkSession.sparkContext.broadcast((vocabulary, log_p))

        def count(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            pieces, log_p = state.value
            lattice = Lattice(pieces)
            total = np.zeros((groups, len(pieces)))
            for batch in batches:
                group, times = batch.column("group").to_numpy(), batch.column("times").to_numpy()
                every = batch.column("word").to_pylist()
                for g in np.unique(group):
                    chosen = np.flatnonzero(group == g)
                    own = [every[k] for k in chosen]
                    for run in in_runs(own):
                        total[g] += lattice.expected(own[run], times[chosen[run]], log_p[:, [g]])
            g, k = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(g.astype(np.int32)), pa.array(k.astype(np.int32)), pa.array(total[g, k])], ["group", "piece", "times"])

        sums = words.mapInArrow(count, "group int, piece int, times double").groupBy("group", "piece").agg(F.sum("times").alias("times")).toPandas()
        times = np.zeros((len(vocabulary), groups))
        times[sums["piece"], sums["group"]] = sums["times"]
        # a hundredth is shared by all groups, so that what one has never seen counts alike for each
        common = times.sum(1) + 0.01
        total = np.maximum(times.sum(0), 1)
        log_p = np.log(0.99 * times / total + 0.01 * (common / common.sum())[:, None])
    return log_p, times.sum(0)
