"""Find benchmark items in documents by latent semantic retrieval and an exact check.

Documents and items are cut into passages, and each passage is a TF-IDF vector over the words of
the benchmark. A randomised singular value decomposition of the passage matrix gives a space of
few dimensions in which passages on the same words lie close even when some words were changed.
Passages whose cosine with an item is high enough are candidates. A candidate counts as a leak if
the longest common subsequence with the item covers most of it, or a smaller part together with
the item's answer.

A few dimensions cannot tell thousands of items apart, and a short item hardly turns the vector of
the passage around it. So candidates also come from an exact look-up: whatever keeps enough of an
item's words keeps some of its rarest ones, close together.

Word frequencies come from all documents. The space is fitted on all items and all passages, and
every passage of every document is searched. Items are taken in blocks, so what is
sent to the tasks is bounded however large the benchmark is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.tables import texts_of
from faresight.llm.words import pieces, split_words

STEP = 16
"""Words between the starts of passages."""

SHORT, LONG = 2, 4
"""Lengths of passages in steps: items of up to SHORT steps of words are sought in short ones, the rest in long ones."""

ITEM_WORDS = 64
"""Longer items are sought in parts of at most this many words."""

BLOCK_ITEMS = 2_000
DIMENSIONS = 96

COSINE = 0.5
COVERED, COVERED_WITH_ANSWER = 0.8, 0.6
ANSWER_WORDS = 5

LEAST_WORDS, WHOLE_BELOW = 3, 5
"""Items of fewer words than WHOLE_BELOW are found where all their words stand in a row; one or two words tell of no leak and match nothing."""

STEPS_AT_ONCE = 1024
"""Steps whose words' weights are gathered at a time."""

HITS = 1 << 20
"""Looked-up words held at a time, about."""


@dataclass
class Items:
    """Item parts to search for, and the words they are made of (sorted hashes)."""

    ids: list
    parts: list[np.ndarray]
    answers: list[np.ndarray]
    own_answer: list[bool]
    words: np.ndarray

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word among the items' words, -1 for others."""
        # the first bits of a hash nearly always tell which of the words it may be
        place = self.places[hashes >> np.uint64(44)]
        several = np.flatnonzero(place < 0)
        place[several] = np.minimum(np.searchsorted(self.words, hashes[several]), len(self.words) - 1)
        return np.where(self.words[place] == hashes, place, -1)

    @cached_property
    def places(self) -> np.ndarray:
        """By the first 20 bits of a hash, the only word that has them (any word if none has), -1 if several have."""
        first = self.words >> np.uint64(44)
        out = np.zeros(1 << 20, np.int64)
        out[first] = np.arange(len(first))
        out[first[1:][first[1:] == first[:-1]]] = -1
        return out


def _items(table: pa.Table) -> Items:
    """Cut items into parts; the last words of an item without an answer of its own serve as one."""
    words = split_words(table.column("text").combine_chunks())
    answers = split_words(table.column("answer").combine_chunks())
    ids, parts, ends, own_answer = [], [], [], []
    for k, item in enumerate(table.column("id").to_pylist()):
        own = words.hash[words.first[k] : words.first[k + 1]]
        answer = answers.hash[answers.first[k] : answers.first[k + 1]]
        count = max(1, -(-len(own) // ITEM_WORDS))
        for part in np.array_split(own, count) if len(own) else []:
            ids.append(item)
            parts.append(part)
            ends.append(answer if len(answer) else part[-ANSWER_WORDS:])
            own_answer.append(len(answer) > 0)
    return Items(ids, parts, ends, own_answer, np.unique(np.concatenate([np.zeros(0, np.uint64), *parts])))


def _step_sums(number: np.ndarray, step: np.ndarray, steps: int, weights: np.ndarray) -> np.ndarray:
    """Sum of the words' weight rows for every step of STEP words; words numbered -1 count nothing."""
    known = number >= 0
    number, step = number[known], step[known]
    out = np.zeros((steps, weights.shape[1]), np.float32)
    begin = np.flatnonzero(np.concatenate([[True], step[1:] != step[:-1]])) if len(step) else np.zeros(0, np.int64)
    # in slices, so that the gathered rows stay in the processor's cache
    for a in range(0, len(begin), STEPS_AT_ONCE):
        low = begin[a]
        high = begin[a + STEPS_AT_ONCE] if a + STEPS_AT_ONCE < len(begin) else len(number)
        out[step[begin[a : a + STEPS_AT_ONCE]]] = np.add.reduceat(weights[number[low:high]], begin[a : a + STEPS_AT_ONCE] - low, axis=0)
    return out


def _steps(words) -> tuple[np.ndarray, np.ndarray]:
    """Step number of every word over all texts, and each text's first step."""
    count = -(-words.counts // STEP)
    first = np.concatenate([[0], np.cumsum(count)])
    inside = np.arange(len(words.hash)) - np.repeat(words.first[:-1], words.counts)
    return np.repeat(first[:-1], words.counts) + inside // STEP, first


def _document_frequencies(docs: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """In how many steps of all documents each of the items' words stands, and the number of steps."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        size = len(items.words)
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = split_words(piece.column("text"))
                step, first = _steps(words)
                number = items.numbers(words.hash)
                pairs = np.sort(step[number >= 0] * size + number[number >= 0])
                total[:size] += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % size, minlength=size)
                total[size] += first[-1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)], ["word", "steps"])

    sums = docs.select("text").mapInArrow(count, "word long, steps long").groupBy("word").agg(F.sum("steps").alias("steps")).toPandas()
    total = np.zeros(len(items.words) + 1, np.int64)
    total[sums["word"]] = sums["steps"]
    return total[:-1], int(total[-1])


def _add_rows(total: np.ndarray, number: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the row of total that its number names."""
    order = np.argsort(number, kind="stable")
    number = number[order]
    begin = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]])) if len(number) else np.zeros(0, np.int64)
    if len(begin):
        total[number[begin]] += np.add.reduceat(rows[order], begin, axis=0)


def _add_product(total: np.ndarray, passage: np.ndarray, number: np.ndarray, idf: np.ndarray, basis: np.ndarray) -> None:
    """Add the transpose of the TF-IDF matrix of some passages times the matrix times the basis, from the passage and the number of every word."""
    cell, times = np.unique(passage[number >= 0] * len(idf) + number[number >= 0], return_counts=True)
    passage, number = np.divmod(cell, len(idf))
    value = times * idf[number]
    value = (value / (np.sqrt(np.bincount(passage, value**2))[passage] + 1e-9)).astype(np.float32)
    # in slices of whole passages, so that the gathered rows stay in the processor's cache
    begin = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]])) if len(passage) else np.zeros(0, np.int64)
    at_once = STEPS_AT_ONCE // LONG
    for a in range(0, len(begin), at_once):
        low, high = begin[a], begin[a + at_once] if a + at_once < len(begin) else len(passage)
        own, weight = number[low:high], value[low:high, None]
        image = np.add.reduceat(basis[own] * weight, begin[a : a + at_once] - low, axis=0)
        _add_rows(total, own, np.repeat(image, np.diff(np.append(begin[a : a + at_once], high)), axis=0) * weight)


def _row_batches(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of total that are not zero, with their numbers."""
    used = np.flatnonzero(total.any(1))
    for a in range(0, len(used), 4096):
        some = used[a : a + 4096]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([row.tobytes() for row in total[some]], pa.binary())], ["number", "row"])


def _passage_product(docs: DataFrame, items: Items, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The transpose of the matrix of all document passages times the matrix times the basis."""
    shared = docs.sparkSession.sparkContext.broadcast((items, idf, basis))
    shape = basis.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, idf, basis = shared.value
        total = np.zeros(shape, np.float32)
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = split_words(piece.column("text"))
                step, first = _steps(words)
                begin = np.repeat(first[:-1], words.counts)
                passage = begin + (step - begin) // LONG
                number = items.numbers(words.hash)
                _add_product(total, passage, number, idf, basis)
        yield from _row_batches(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            _add_rows(total, batch.column("number").to_numpy(), _rows(batch, shape[1]))
        yield from _row_batches(total)

    kind = "number long, row binary"
    sums = docs.select("text").mapInArrow(multiply, kind).repartition("number").mapInArrow(add, kind).toArrow()
    total = np.zeros(shape, np.float32)
    total[sums.column("number").to_numpy()] = _rows(sums, shape[1])
    return total


def _rows(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("row").to_pylist()), np.float32).reshape(-1, width)


def _latent_space(docs: DataFrame, items: Items, idf: np.ndarray, steps: int, dimensions: int) -> np.ndarray:
    """Weights that take word counts to the latent space, by a randomised SVD of all items and passages.

    The product with one random basis is enough for it, so the documents are read once (Nyström's form).
    """
    basis = np.random.default_rng(7).standard_normal((len(idf), min(dimensions + 16, len(idf))))
    basis = np.linalg.qr(basis)[0].astype(np.float32)
    image = np.zeros(basis.shape, np.float32)
    _add_product(image, np.repeat(np.arange(len(items.parts)), [len(p) for p in items.parts]), items.numbers(np.concatenate(items.parts)), idf, basis)
    # items weigh as much as the documents together
    image += _passage_product(docs, items, idf, basis) * (len(items.parts) / max(1, steps / LONG))
    small = basis.T.astype(np.float64) @ image
    values, turn = np.linalg.eigh((small + small.T) / 2)
    used = values > 1e-6 * max(values[-1], 1e-30)
    best = np.linalg.svd(image @ (turn[:, used] / np.sqrt(values[used])), full_matrices=False)[0][:, :dimensions]
    return (idf[:, None] * best).astype(np.float32)


def common_subsequence(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item and some words; masks has the item's places of each word as bits."""
    full = (1 << size) - 1
    free = full
    for word in words:
        if at := masks.get(word):
            met = free & at
            free = ((free + met) | (free - met)) & full
    return size - free.bit_count()


def _contains(words: np.ndarray, answer: np.ndarray) -> bool:
    n = len(words) - len(answer) + 1
    return n > 0 and bool(np.logical_and.reduce([words[k : k + n] == a for k, a in enumerate(answer)]).any())


class RareWords:
    """Looks up where documents hold enough words of an item part, close together.

    A copy that keeps `least` of a part's n words keeps at least `several` of any n - least + several
    of them. Those looked up are the rarest ones. Up to `slack` words may stand between those of a copy.
    """

    def __init__(self, items: Items, frequency: np.ndarray) -> None:
        self.size = np.array([len(p) for p in items.parts])
        # the last words of a short item are too much of it to confirm the rest
        answered = np.array(items.own_answer) | (self.size >= 4 * ANSWER_WORDS)
        whole = self.size < WHOLE_BELOW
        self.least = np.array([math.ceil(n * (COVERED_WITH_ANSWER if a else COVERED) - 1e-9) for n, a in zip(self.size.tolist(), answered, strict=True)])
        self.least = np.where(whole, self.size, self.least)
        self.several = np.minimum(self.least, 2 + self.least // 8)
        self.slack = np.where(whole, 0, self.size // 4)
        self.numbers = np.full((len(self.size), int(self.size.max())), -2, np.int32)
        found = [np.zeros((3, 0), np.int64)]
        for k, part in enumerate(items.parts):
            number = items.numbers(part)
            self.numbers[k, : len(part)] = number
            if len(part) >= LEAST_WORDS:
                rare = np.argsort(frequency[number], kind="stable")[: len(part) - self.least[k] + self.several[k]]
                found.append(np.stack([number[rare], np.full(len(rare), k), rare]))
        word, part, place = np.concatenate(found, 1)
        order = np.argsort(word, kind="stable")
        self.part, self.place = part[order], place[order]
        self.first = np.searchsorted(word[order], np.arange(len(items.words) + 1))

    def places(self, number: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Part, text and start (in words) of possible copies, from the number and the text of every word."""
        times = np.where(number >= 0, self.first[number + 1] - self.first[number], 0)
        at = np.flatnonzero(times)
        upto = np.cumsum(times[at])
        reach = 2 * ITEM_WORDS
        a = 0
        while a < len(at):
            b = max(a + 1, int(np.searchsorted(upto, (upto[a - 1] if a else 0) + HITS)))
            # copies that begin in this slice may end in the next
            word = at[a : np.searchsorted(at, at[b - 1] + reach)]
            a = b
            count = times[word]
            hit = np.arange(count.sum()) + np.repeat(self.first[number[word]] - np.cumsum(count) + count, count)
            key = self.part[hit] * (len(number) + reach) + np.repeat(word, count)
            order = np.argsort(key)
            key, hit = key[order], hit[order]
            part = self.part[hit]
            last = np.arange(len(key)) + self.several[part] - 1
            near = last < len(key)
            near[near] = key[last[near]] - key[near] < (self.size + self.slack)[part[near]]
            part, where = part[near], key[near] % (len(number) + reach)
            yield from self._held(part, text[where], where - self.place[hit[near]], number)

    def _held(self, part: np.ndarray, text: np.ndarray, start: np.ndarray, number: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Those of some places, once each, around which at least `least` of the part's words stand."""
        order = np.lexsort((start, text, part))
        part, text, start = part[order], text[order], start[order]
        new = np.ones(len(part), bool)
        new[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1])
        part, text, start = part[new], text[new], start[new]
        size = self.size[part]
        for n in np.unique(size).tolist():
            same = np.flatnonzero(size == n)
            slack = int(self.slack[part[same[0]]])
            span = np.arange(-slack, n + slack)
            for some in np.array_split(same, 1 + len(same) * n * len(span) // (1 << 22)):
                around = number[np.clip(start[some, None] + span, 0, len(number) - 1)]
                held = np.zeros(len(some), np.int64)
                for k in range(n):
                    held += (around == self.numbers[part[some], k][:, None]).any(1)
                good = some[held >= self.least[part[some]]]
                yield from zip(part[good].tolist(), text[good].tolist(), start[good].tolist(), strict=True)


def _search(docs: DataFrame, items: Items, weights: np.ndarray, rare: RareWords, cosine: float) -> DataFrame:
    kind = docs.schema["id"].dataType.simpleString()
    item_kind = pa.array(items.ids).type
    shared = docs.sparkSession.sparkContext.broadcast((items, weights, rare))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, rare = shared.value
        masks = []
        for part in items.parts:
            places: dict[int, int] = {}
            for k, word in enumerate(part.tolist()):
                places[word] = places.get(word, 0) | 1 << k
            masks.append(places)
        lengths = np.array([len(p) for p in items.parts])
        asked = np.stack([weights[items.numbers(p)].sum(0) for p in items.parts])
        asked /= np.linalg.norm(asked, axis=1, keepdims=True) + 1e-9
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = split_words(piece.column("text"))
                step, first = _steps(words)
                number = items.numbers(words.hash)
                sums = _step_sums(number, step, int(first[-1]), weights)
                of_step = np.repeat(np.arange(len(piece)), np.diff(first))
                best: dict[tuple[int, int], tuple[float, float, bool]] = {}
                seen = set()
                for size, chosen in ((SHORT, np.flatnonzero((lengths >= WHOLE_BELOW) & (lengths <= SHORT * STEP))), (LONG, np.flatnonzero(lengths > SHORT * STEP))):
                    if not len(chosen) or not len(sums):
                        continue
                    passage = sums.copy()
                    for k in range(1, size):
                        passage[:-k] += sums[k:] * (of_step[k:] == of_step[:-k])[:, None]
                    passage /= np.linalg.norm(passage, axis=1, keepdims=True) + 1e-9
                    for a in range(0, len(passage), 8192):
                        near = passage[a : a + 8192] @ asked[chosen].T
                        for at, column in zip(*np.nonzero(near >= cosine), strict=True):
                            part, doc = int(chosen[column]), int(of_step[a + at])
                            begin = int(words.first[doc] + (a + at - first[doc]) * STEP)
                            low, high = max(int(words.first[doc]), begin - size * STEP), min(int(words.first[doc + 1]), begin + 2 * size * STEP)
                            if (part, low, high) in seen:
                                continue
                            seen.add((part, low, high))
                            region = words.hash[low:high]
                            covered = common_subsequence(masks[part], len(items.parts[part]), region.tolist()) / len(items.parts[part])
                            if covered < COVERED_WITH_ANSWER:
                                continue
                            answered = _contains(region, items.answers[part])
                            if covered >= COVERED or answered:
                                best[doc, part] = max(best.get((doc, part), (0.0, 0.0, False)), (covered, float(near[at, column]), answered))
                for part, doc, start in rare.places(number, words.text_of_word):
                    if best.get((doc, part), (0.0,))[0] == 1:
                        continue
                    begin, end, size = int(words.first[doc]), int(words.first[doc + 1]), len(items.parts[part])
                    slack = int(rare.slack[part])
                    low, high = max(begin, start - slack), min(end, start + size + slack)
                    common = common_subsequence(masks[part], size, words.hash[low:high].tolist())
                    if common < rare.least[part]:
                        continue
                    answered = _contains(words.hash[max(begin, start - LONG * STEP) : min(end, start + 2 * LONG * STEP)], items.answers[part])
                    if common >= COVERED * size or answered:
                        known = number[low:high]
                        vector = weights[known[known >= 0]].sum(0)
                        near_by = float(vector @ asked[part] / (np.linalg.norm(vector) + 1e-9))
                        best[doc, part] = max(best.get((doc, part), (0.0, 0.0, False)), (common / size, near_by, answered))
                rows = [(doc, items.ids[part], *found) for (doc, part), found in best.items()]
                doc, item, covered, near_by, answered = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id").take(pa.array(doc, pa.int64())), pa.array(item, item_kind), pa.array(covered, pa.float64()), pa.array(near_by, pa.float64()), pa.array(answered, pa.bool_())],
                    ["id", "item", "covered", "cosine", "answered"])

    names = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string"}
    return docs.mapInArrow(search, f"id {kind}, item {names.get(item_kind, 'long')}, covered double, cosine double, answered boolean")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text: str = "text",
               answer_col: str | None = None, cosine: float = COSINE, dimensions: int = DIMENSIONS) -> DataFrame:
    """Pairs of a document and a benchmark item found in it: id, item id, covered, cosine and answered.

    covered is the share of the item (of its best part, if it is long) in the common subsequence. Items of
    WHOLE_BELOW words or more are found at any cosine if enough of their words stand close together, those of three or four if
    all words stand in a row; shorter ones match nothing. Texts
    that are null or have no words match nothing, and an empty benchmark gives an empty result. Repeated
    rows of either table give one pair. A null id is an id like others; other columns are ignored.
    """
    texts = texts_of(docs, id_col, text_col)
    asked = benchmark.select(F.col(f"`{item_col}`").alias("id"), F.col(f"`{item_text}`").alias("text"), (F.col(f"`{answer_col}`") if answer_col else F.lit(None).cast("string")).alias("answer")).distinct()
    blocks = -(-asked.count() // BLOCK_ITEMS)
    found = None
    for block in range(blocks):
        items = _items(asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow())
        if not items.parts:
            continue
        frequency, steps = _document_frequencies(texts, items)
        idf = np.log((steps + 1) / (frequency + 1)).astype(np.float32)
        one = _search(texts, items, _latent_space(texts, items, idf, steps, dimensions), RareWords(items, frequency), cosine)
        found = one if found is None else found.unionByName(one)
    if found is None:
        found = texts.join(asked.select(F.col("id").alias("item")), F.lit(False)).select("id", "item", F.lit(0.0).alias("covered"), F.lit(0.0).alias("cosine"), F.lit(False).alias("answered"))
    top = found.groupBy("id", "item").agg(F.max(F.struct("covered", "cosine", "answered")).alias("best"))
    return top.select(F.col("id").alias(id_col), F.col("item").alias(item_col if item_col != id_col else "item"), "best.*")
