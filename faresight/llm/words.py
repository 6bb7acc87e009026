"""White-space words of an Arrow text column as arrays of 64-bit hashes.

Everything that counts, compares or encodes words works on these arrays, so the cost
per word is a few array operations and each different word is looked at once per piece
of a batch. A word is a run of bytes outside 0x20 and 0x09-0x0D; UTF-8 never uses those
bytes inside a character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

PIECE_BYTES = 2 << 20
"""Bytes of text hashed at a time; bounds the working memory, also for a single very long text."""

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


@dataclass
class Words:
    """Words of several texts, in order.

    data: the bytes of all texts, A-Z lower-cased if asked for; start, end: each word's
    place in data; hash: its hash; first: for text i, words first[i]:first[i + 1] are its own.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def word(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8")

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, a value for each byte, and which bytes are white space."""

    def powers(base: int) -> np.ndarray:
        x = np.full(PIECE_BYTES + 1, base, np.uint64)
        x[0] = 1
        return np.multiply.accumulate(x)

    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return powers(_FACTOR), powers(_INVERSE), mix(np.arange(1, 257, dtype=np.uint64)), space


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for many spans of up to PIECE_BYTES // 2 bytes, sorted by start."""
    power, inverse, value, _ = _tables()
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        low = int(start[i])
        j = max(i + 1, int(np.searchsorted(start, low + PIECE_BYTES // 2, "left")))
        s, e = start[i:j] - low, end[i:j] - low
        size = int(e.max())
        if size > PIECE_BYTES:  # a single word longer than a piece
            s, e = s[:1], e[:1]
            j = i + 1
            total = np.uint64(0)
            for at in range(0, int(e[0]), PIECE_BYTES):
                part = data[low + at : low + min(at + PIECE_BYTES, int(e[0]))]
                total = mix(np.array([total], np.uint64))[0] + (value[part] * power[: len(part)]).sum(dtype=np.uint64)
            out[i] = total
        else:
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(value[data[low : low + size]] * power[:size], out=sums[1:])
            out[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(out + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words of every text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_tables()[3][data]
    edge = inside[1:] != inside[:-1]
    # a text's end ends its last word, even if the next text begins with one
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    bounds = np.flatnonzero(edge)
    if len(cuts):
        bounds = np.sort(np.concatenate([bounds, cuts, cuts]))
    start, end = bounds[::2], bounds[1::2]
    return Words(data, start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def pieces(batch: pa.RecordBatch, column: str, size: int = 2 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text each (one row at least)."""
    texts = batch.column(column)
    lengths = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)] if len(lengths) else [0]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different hashes in order, the place of one occurrence of each, and for every hash its number among them."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(new) - 1
    return ordered[new], order[new], inverse


class WordCache:
    """Values of words, worked out once for each different word that a worker meets.

    compute takes the UTF-8 bytes of new words and returns an array with a row for each. Beyond
    `most` words the cache starts anew, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], most: int = 1_000_000) -> None:
        self.compute, self.most = compute, most
        self.known: np.ndarray = np.zeros(0, np.uint64)
        self.values: np.ndarray | None = None

    def distinct_values(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """A row of values for each different word, and for every word the number of its row."""
        hashes, where, inverse = distinct(words.hash)
        if self.values is None or len(self.known) + len(hashes) > self.most:
            self.known, self.values = np.zeros(0, np.uint64), self.compute([])
        at = np.searchsorted(self.known, hashes)
        old = np.zeros(len(hashes), bool)
        if len(self.known):
            old = self.known[np.minimum(at, len(self.known) - 1)] == hashes
        if not old.all():
            data = words.data.tobytes()
            places = where[~old]
            new = self.compute([data[a:b] for a, b in zip(words.start[places].tolist(), words.end[places].tolist(), strict=True)])
            self.known = np.insert(self.known, at[~old], hashes[~old])
            self.values = np.insert(self.values, at[~old], new, axis=0)
            at = np.searchsorted(self.known, hashes)
        return self.values[at], inverse
