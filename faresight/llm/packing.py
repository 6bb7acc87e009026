"""Pack documents into training sequences of power-of-two lengths.

A document's token count is written in binary: it is cut into as many full sequences as fit and
one piece for each further bit, longest first. Every piece is a sequence of its own, so no
sequence crosses documents and none needs padding; sequences of one length form a bucket, from
which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.tables import texts_of
from faresight.llm.tokenizer_files import read_tokenizer, tokenizer_path
from faresight.llm.words import WordCache, pieces, split_words

VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 4096
END = 2
TEXT_BYTES = 1 << 20
"""Bytes of text packed at a time, and WORDS words encoded at a time; both bound a worker's memory."""
WORDS = 4096


class WordIds:
    """Token ids of words, in one array that grows with the different words met."""

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.ids = np.zeros(0, np.uint32)
        self.cache = WordCache(self.encode)

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Where each word's ids begin, and how many there are."""
        if not words:
            self.ids = np.zeros(0, np.uint32)
            return np.zeros((0, 2), np.int64)
        found = []
        for k in range(0, len(words), WORDS):  # the tokenizer's own records of a word are far larger than its ids
            found += [e.ids for e in self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in words[k : k + WORDS]], add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((k for ids in found for k in ids), np.uint32, int(size.sum()))])
        return np.stack([begin, size], 1)

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by `end`, and where each text's begin."""
        words = split_words(texts, lower=False)
        values, inverse = self.cache.distinct_values(words)
        begin, size = values[inverse].T if len(inverse) else np.zeros((2, 0), np.int64)
        total = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(total[-1]) + np.repeat(begin - total[:-1], size)
        first = total[words.first] + np.arange(len(words.first))
        out = np.full(first[-1], end, np.uint32)
        inside = np.ones(len(out), bool)
        inside[first[1:] - 1] = False
        out[inside] = self.ids[at]
        return out, first


@lru_cache(1)
def word_ids(spec: str) -> WordIds:
    """Kept by a worker for its next tasks."""
    return WordIds(spec)


def binary_cuts(tokens: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents of the given sizes: document number, start and length of each."""
    bits = [most >> k for k in range(most.bit_length())]
    parts = np.stack([tokens // most, *((tokens & b) > 0 for b in bits[1:])], 1).astype(np.int64)
    doc = np.repeat(np.arange(len(tokens)), parts.sum(1))
    length = np.repeat(np.tile(bits, len(tokens)), parts.ravel())
    ends = np.cumsum(length)
    before = np.cumsum(tokens) - tokens
    return doc, ends - length - before[doc], length


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None, most: int = MAX_TOKENS, end: int = END) -> DataFrame:
    """Per piece: id, start and length in its document, doc_tokens, sequence_id, offset and ids.

    A document is its token ids followed by `end`. ids holds the piece's ids as little-endian
    unsigned 32-bit numbers. most must be a power of two. A null or empty text is the end token
    alone. Rows with a null or repeated id are packed like others; other columns are ignored.
    """
    if most < 1 or most & (most - 1):
        raise ValueError("the longest sequence must be a power of two")
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(vocabulary or tokenizer_path(VOCABULARY)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(spec.value)
        for batch in batches:
            for piece in pieces(batch, "text", TEXT_BYTES):
                ids, first = encode(piece.column("text"), end)
                tokens = np.diff(first)
                doc, start, length = binary_cuts(tokens, most)
                ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([piece.column("id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]), data], ["id", "start", "length", "doc_tokens", "ids"])

    docs = texts_of(docs, id_col, text_col)
    cuts = docs.mapInArrow(cut, f"id {docs.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary")
    return cuts.select(F.col("id").alias(id_col), "start", "length", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids")


def piece_digests(packed: DataFrame) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
