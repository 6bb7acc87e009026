"""Token counts of a byte-pair vocabulary without producing the tokens.

A word starts as a list of symbols. A heap holds its adjacent pairs by merge rank; the pair of
lowest rank is merged again and again, and the linked list of symbols gives its new neighbours.
The count is the number of symbols at the start less the number of merges. Words are separated
by white space, which no token of the vocabulary crosses, so each different word is counted once
per worker and texts of any length are counted whole.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faresight.llm.tables import texts_of
from faresight.llm.tokenizer_files import read_tokenizer, tokenizer_path
from faresight.llm.words import WordCache, pieces, split_words

VOCABULARY = "word_bpe_49k.json"


class PairMerger:
    """Counts tokens of words by the rules of a tokenizer file."""

    def __init__(self, spec: str) -> None:
        import regex
        from tokenizers import Tokenizer

        model = json.loads(spec)
        library = Tokenizer.from_str(spec)  # for its own normalisation and pre-splitting
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in model["added_tokens"]) or r"(?!)")
        self.rank = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): k for k, m in enumerate(model["model"]["merges"])}
        self.word_end = model["model"].get("end_of_word_suffix") or ""
        self.counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Tokens of a text without white space; a special string in it is one token."""
        total = 0
        parts = self.special.split(word)
        for part in parts:
            if part:
                for chunk, _ in self.split(self.normalize(part)):
                    if (n := self.counts.get(chunk)) is None:
                        if len(self.counts) > 1_000_000:
                            self.counts.clear()
                        n = self.counts[chunk] = self.merge(chunk)
                    total += n
        return total + len(parts) - 1

    def merge(self, chunk: str) -> int:
        symbols: list[str | None] = [*chunk[:-1], chunk[-1] + self.word_end]
        size = count = len(symbols)
        left, right = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(r, k, a, b) for k, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if (r := self.rank.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, k, a, b = heapq.heappop(heap)
            after = right[k]
            if symbols[k] != a or after >= size or symbols[after] != b:
                continue  # one of the two has been merged meanwhile
            symbols[k], symbols[after] = a + b, None
            count -= 1
            right[k] = right[after]
            if right[k] < size:
                left[right[k]] = k
            for i, j in ((left[k], k), (k, right[k])):
                if i >= 0 and j < size and (r := self.rank.get((symbols[i], symbols[j]))) is not None:
                    heapq.heappush(heap, (r, i, symbols[i], symbols[j]))
        return count


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Per row of docs: its id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens).

    No begin or end tokens are counted. A null or empty text has none. Rows with a null or repeated
    id are counted like others; other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(vocabulary or tokenizer_path(VOCABULARY)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(spec.value)
        cache = WordCache(lambda words: np.array([merger.count(w.decode("utf-8")) for w in words], np.int64))
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = split_words(piece.column("text"), lower=False)
                values, inverse = cache.distinct_values(words)
                total = np.concatenate([[0], np.cumsum(values[inverse])])
                tokens = total[words.first[1:]] - total[words.first[:-1]]
                size = pa.compute.fill_null(pa.compute.binary_length(piece.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([piece.column("id"), size, pa.array(tokens), pa.array(tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    docs = texts_of(docs, id_col, text_col)
    counted = docs.mapInArrow(count, f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_col)
