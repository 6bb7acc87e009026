"""Byte-level byte-pair encoding by Spark's higher-order functions, and back.

A word is written with one character per token, first a token for each byte. A literal map holds every
merge of the vocabulary under the bytes that it joins, by rank: the merges whose bytes occur in the word are found and
folded over it from the lowest rank on, each replacing its two tokens everywhere, from the left. That gives the
same tokens as merging pair by pair, since a merge only makes room for merges of higher rank. Decoding
puts the binary pieces of the tokens side by side.

Each different word is encoded once for many blocks of texts. Texts are kept as places in their
block's list of words meanwhile, and these lists travel whole for each range of hashes, so no row per word is ever shuffled.
A list is one sorted text on its way out and compressed token numbers on its way back, which takes far less room than an array of words.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.tables import texts_of
from faresight.llm.tokenizer_files import read_model, tokenizer_path
from faresight.llm.words import Words, distinct, pieces, span_hashes

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPACE, OTHER = r"\p{IsWhite_Space}", r"\P{IsWhite_Space}"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?!{OTHER})|{SPACE}+"
"""Merges stay within the matches of this pattern. Letters newer than the Java version's Unicode tables count as symbols."""

FIRST = 0x100
"""The character of token 0; the others follow. BREAK stands between matches of the pattern."""
BREAK = "\ue000"
BUCKETS = 1 << 16
STEP = 64
BLOCK_BYTES = 4 << 20


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: lines of a token in base64 and its rank, which is its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def _char(rank: int) -> str:
    return chr(FIRST + rank)


def merges(ranks: dict[bytes, int]) -> dict[str, str]:
    """For the bytes of each longer token (one character each): the characters of the token and of the two that it joins."""
    found = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            lowest, at = min((ranks.get(a + b, rank), k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if lowest >= rank:
                raise ValueError(f"no merges lead to token {rank}")
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            found["".join(_char(ranks[token[i : i + 1]]) for i in range(len(token)))] = "".join(_char(ranks[t]) for t in (token, *parts))
    return found


class WordEncoder:
    """Column expressions that encode words by the merges of a vocabulary."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        if max(ranks.values()) + FIRST >= 0xD800:
            raise ValueError("the vocabulary has too many tokens for one character each")
        found = merges(ranks)
        self.longest = max(map(len, found))
        self.bytes = "".join(map(chr, range(256))), "".join(_char(ranks[bytes([b])]) for b in range(256))
        keys = spark.createDataFrame([(k,) for k in found], "key string")
        buckets: list[dict[str, str]] = [{} for _ in range(BUCKETS)]
        for key, bucket in keys.select("key", self._bucket(F.col("key"))).collect():
            buckets[bucket - 1][key] = found[key]
        self.rank_map = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")

    @staticmethod
    def _bucket(key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(BUCKETS)) + 1

    def _merges_in(self, word: Column) -> Column:
        """The merges whose bytes stand together somewhere in a word, looked for step by step so that long words cost no more per byte."""
        def at(part: Column, start: Column) -> Column:
            sizes = F.sequence(F.lit(2), F.greatest(F.lit(2), F.least(F.lit(self.longest), F.char_length(part) - start + 1)))
            keys = F.transform(sizes, lambda n: F.substring(part, start, n))
            return F.filter(F.transform(keys, lambda k: F.element_at(F.element_at(self.rank_map, self._bucket(k)), k)), lambda m: m.isNotNull())

        def within(part: Column) -> Column:
            return F.flatten(F.transform(F.sequence(F.lit(1), F.least(F.lit(STEP), F.char_length(part))), lambda i: at(part, i)))

        parts = F.regexp_extract_all(word, F.lit(rf"(?s)(?=(.{{1,{STEP + self.longest}}})).{{1,{STEP}}}"), F.lit(1))
        return F.array_distinct(F.flatten(F.transform(parts, within)))

    def encode(self, word: Column) -> Column:
        """The tokens of a text, one character each."""
        parts = F.regexp_extract_all(word, F.lit(PATTERN), F.lit(0))
        symbols = F.array_join(F.transform(parts, lambda p: F.translate(F.decode(p.cast("binary"), "ISO-8859-1"), *self.bytes)), BREAK)
        folded = F.aggregate(F.sort_array(self._merges_in(symbols)), symbols, lambda w, m: F.replace(w, F.substring(m, 2, 2), F.substring(m, 1, 1)))
        return F.replace(folded, F.lit(BREAK), F.lit(""))


def token_pieces(ranks: dict[bytes, int]) -> pa.LargeBinaryArray:
    """The bytes of every id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def decode(ids: np.ndarray, ends: np.ndarray, entries: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """The bytes of several texts' ids, given in a row with the place where each text ends."""
    return _side_by_side(entries.take(pa.array(ids)), ends)


def _side_by_side(entries: pa.LargeBinaryArray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """Runs of entries as one each; ends begins with 0."""
    upto = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(entries)))])
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(upto[ends]), entries.buffers()[2]])


def _runs(ids: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """Runs of 32-bit ids as one entry each; ends begins with 0."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(4 * ends.astype(np.int64)), pa.py_buffer(ids)])


def pattern_words(texts: pa.Array) -> Words:
    """Every text cut at places where a match of the pattern ends for certain.

    That is between a word and a space, before ASCII punctuation after an ASCII letter and after a line end before a letter.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    mark = (data > 0x20) & (data < 0x7F) & ~letter
    word_end = letter | mark
    word_end[1:] |= (data[1:] >= 0x80) & ~np.isin(data[:-1], [0xC2, 0x80, 0x81, 0x9A])  # no end of a white-space character
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = (word_end[:-1] & (data[1:] == 0x20)) | (letter[:-1] & mark[1:]) | ((data[:-1] == 0x0A) & letter[1:])
    start[offsets[:-1]] = True
    start = np.flatnonzero(start[:-1])
    end = np.append(start[1:], len(data)) if len(start) else start
    return Words(data, start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers compressed, with their lowest bytes first, then all the second ones and so on."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def separator(words: str) -> str:
    """A text that does not occur in words, and that can be told from them wherever it stands between two."""
    return next(s for s in ("\x01" * k + "\x02" for k in count()) if s not in words)


def by_frequency(counts: np.ndarray) -> np.ndarray:
    """Places of words in the order of their numbers: frequent words get small numbers, which take less room."""
    return np.argsort(-counts, kind="stable")


def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress lists of tokens, written as in WordEncoder with BREAK after each word."""
    for batch in batches:
        symbols = [np.frombuffer(t.encode("utf-16-le"), "<u2") for t in batch.column("tokens").to_pylist()]
        columns = [batch.column(c) for c in ("part", "own_block", "own_seal")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([pa.compress(s.tobytes(), "zstd", asbytes=True) for s in symbols], pa.binary()), pa.array(map(len, symbols), pa.int64())],
                                         ["part", "own_block", "own_seal", "tokens", "n_symbols"])


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Per row of docs: its id, ids (little-endian unsigned 32-bit numbers) and decoded, the bytes that these ids give.

    Special tokens are ordinary text. A null or empty text has no ids. Rows with a null or repeated id are
    encoded like others; other columns are ignored. docs are read twice and must come in the same order both times, as a stored
    table does; if they don't, the job fails.
    """
    ranks = read_ranks(read_model(vocabulary or tokenizer_path(VOCABULARY)))
    encoder = WordEncoder(docs.sparkSession, ranks)
    entries = docs.sparkSession.sparkContext.broadcast(token_pieces(ranks))
    docs = texts_of(docs, id_col, text_col)
    id_type = docs.schema["id"].dataType.simpleString()

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def blocks(batches: Iterator[pa.RecordBatch], ask: bool) -> Iterator[pa.RecordBatch]:
        """The lists of different words of each block, or else the places of every text's words in these lists."""
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, "text", BLOCK_BYTES):
                if not piece.num_rows:
                    continue
                words = pattern_words(piece.column("text"))
                hashes, where, inverse = distinct(words.hash)
                part = (hashes % np.uint64(ranges)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                seal = zlib.crc32(hashes[order].tobytes())
                if ask:
                    data, at = words.data.tobytes(), where[order]
                    own = [data[s:e].decode() for s, e in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
                    parts, first = np.unique(part[order], return_index=True)
                    bounds = [*first.tolist(), len(own)]
                    lists = [own[s:e] for s, e in zip(bounds, bounds[1:], strict=False)]
                    between = [separator("".join(own)) for own in lists]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts), block)), pa.array(np.full(len(parts), seal)), pa.array(parts + ranges * (block >> 41)),
                                                      pa.array([b.join(own) for b, own in zip(between, lists, strict=True)], pa.string()), pa.array(between, pa.string())], ["block", "seal", "part", "words", "between"])
                else:
                    counts = np.bincount(inverse, minlength=len(where))[order]
                    number = np.empty(len(where), np.int32)
                    number[order[by_frequency(counts)]] = np.arange(len(where))
                    places = pa.array([packed(number[inverse[s:e]]) for s, e in zip(words.first, words.first[1:], strict=False)], pa.binary())
                    yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(np.full(len(piece), block)), pa.array(np.full(len(piece), seal)), places, pa.array(words.counts),
                                                      pa.array([packed(counts)] + [None] * (len(piece) - 1), pa.binary()), pa.array([len(order)] * len(piece))],
                                                     ["id", "block", "seal", "places", "n_words", "own_counts", "n_own"])
                del words, hashes, where, inverse
                pa.default_memory_pool().release_unused()
                block += 1

    asked = docs.mapInArrow(partial(blocks, ask=True), "block long, seal long, part long, words string, between string").repartition("part")
    placed = docs.mapInArrow(partial(blocks, ask=False), f"id {id_type}, block long, seal long, places binary, n_words long, own_counts binary, n_own long")
    # a range of hashes holds words of at most 512 tasks; all that is grouped here lies in one task already
    each = asked.select("part", "block", "seal", F.posexplode(F.split("words", F.col("between"))).alias("place", "word")).groupBy("part", "word").agg(F.collect_list(F.struct("block", "seal", "place")).alias("at"))
    tokens = each.select("part", "at", encoder.encode(F.col("word")).alias("tokens")).select("part", "tokens", F.inline("at"))
    coded = tokens.groupBy("part", F.col("block").alias("own_block"), F.col("seal").alias("own_seal")).agg(F.sort_array(F.collect_list(F.struct("place", "tokens")))["tokens"].alias("tokens"))
    coded = coded.withColumn("tokens", F.concat(F.array_join("tokens", BREAK), F.lit(BREAK)))
    coded = coded.mapInArrow(shrink, "part long, own_block long, own_seal long, tokens binary, n_symbols long")

    def put_together(texts: pa.Table, words: pa.Table) -> pa.Table:
        if len(pc.unique(pa.chunked_array([*texts["seal"].chunks, *words["own_seal"].chunks]))) != 1:
            raise ValueError("the documents did not come in the same order when read again; store them first")
        words = words.sort_by("part")
        symbols = np.concatenate([np.zeros(0, "<u2"), *(np.frombuffer(pa.decompress(t, 2 * n, "zstd", asbytes=True), "<u2") for t, n in zip(words["tokens"].to_pylist(), words["n_symbols"].to_pylist(), strict=True))])
        ends = np.flatnonzero(symbols == ord(BREAK))
        numbers = _runs(symbols[symbols != ord(BREAK)].astype("<u4") - FIRST, np.concatenate([[0], ends - np.arange(len(ends))]))
        counts = next(unpacked(c, n) for c, n in zip(texts["own_counts"].to_pylist(), texts["n_own"].to_pylist(), strict=True) if c is not None)
        numbers = numbers.take(pa.array(by_frequency(counts)))
        n_words = np.asarray(texts["n_words"])
        places = np.concatenate([unpacked(p, n) for p, n in zip(texts["places"].to_pylist(), n_words.tolist(), strict=True)])
        ids = _side_by_side(numbers.take(pa.array(places)), np.concatenate([[0], np.cumsum(n_words)]))
        ends = np.frombuffer(ids.buffers()[1], np.int64) // 4
        decoded = decode(np.frombuffer(ids.buffers()[2] or b"", "<u4"), ends, entries.value)
        return pa.table([texts["id"], ids.cast(pa.binary()), decoded.cast(pa.binary())], ["id", "ids", "decoded"])

    found = placed.groupBy("block").cogroup(coded.groupBy("own_block")).applyInArrow(put_together, f"id {id_type}, ids binary, decoded binary")
    return found.withColumnRenamed("id", id_col)


def code_digests(encoded: DataFrame) -> DataFrame:
    """The number of ids, and digests in place of the ids and of what they decode to."""
    others = [c for c in encoded.columns if c not in ("ids", "decoded")]
    return encoded.select(*others, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
