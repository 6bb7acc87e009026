"""Align the tokens of two vocabularies over the same text.

A is a byte-level vocabulary and encodes a space and the text, B is a piece vocabulary and adds that
space itself. Where a token of each ends at the same byte, the text is cut; the tokens between two
cuts form a group, and every A token of a group is linked with every B token of it.

No token of either vocabulary goes on over a space after a word, so texts fall into words with the
space before them, and each different word is aligned once by a worker. Words are aligned many at a time as
Arrow columns: token lists are flattened, segmented cumulative sums give every token's end, a hash
join on the ends finds the cuts, and grouped tables count the linked id pairs. Spark adds up the
counts that each block of texts has and sends a block the totals of its own pairs only, so neither the corpus'
pairs nor a frequent pair's documents ever meet in one task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm.tables import saved, texts_of
from faresight.llm.tokenizer_files import read_model, tokenizer_path
from faresight.llm.words import WordCache, Words, pieces, span_hashes

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
PAIR_BITS = 32
RUN_BYTES = 64 << 10
"""Bytes of words given to a tokenizer at once."""
FEW_PAIRS = 64
"""Groups of up to so many links are written out link by link."""


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Token ids of words that begin with a space, and the bytes of every id."""

    def __init__(self, byte_spec: bytes, piece_spec: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_spec.decode("utf-8"))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_spec)
        letters = byte_of_letter()
        entries = [self.a.id_to_token(k) or "" for k in range(self.a.get_vocab_size())]
        special = {t["id"] for t in json.loads(byte_spec)["added_tokens"]}
        self.a_bytes = pa.array([e.encode() if k in special else bytes(letters[c] for c in e) for k, e in enumerate(entries)], pa.large_binary())
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = pa.array([bytes([int(n[3:5], 16)]) if self.b.is_byte(k) else n.replace("▁", " ").encode() for k, n in enumerate(names)], pa.large_binary())

    def __call__(self, words: list[bytes]) -> tuple[pa.LargeListArray, pa.LargeListArray]:
        """Ids of both vocabularies, a list for each word.

        Words are encoded in runs, which is exact where each ends so that a new word may follow, and cut again by their
        bytes. A run that its tokens do not spell is encoded word by word.
        """
        size = np.fromiter(map(len, words), np.int64, len(words))
        ends = [_ends_word(w) for w in words]
        lists = []
        for encode, entries in ((self.encode_a, self.a_bytes), (self.encode_b, self.b_bytes)):
            length = np.asarray(pc.binary_length(entries))
            ids, counts = [], np.zeros(len(words), np.int64)
            at = 0
            while at < len(words):
                upto = max(at + 1, int(np.searchsorted(np.cumsum(size[at : at + RUN_BYTES]), RUN_BYTES)) + at)
                run = words[at:upto]
                stop = next((k for k, e in enumerate(ends[at:upto]) if not e), None)
                if stop is not None:
                    upto, run = at + stop + 1, run[: stop + 1]
                found = encode(b"".join(run))
                edge = np.searchsorted(np.cumsum(length[found]), np.cumsum(size[at:upto])) + 1 if len(found) else np.zeros(len(run), np.int64)
                if len(run) > 1 and entries.take(pa.array(found)).buffers()[2].to_pybytes() != b"".join(run):
                    each = [encode(w) for w in run]
                    found, edge = np.concatenate(each), np.cumsum([len(e) for e in each])
                elif len(run) == 1:
                    edge = np.array([len(found)])
                ids.append(found)
                counts[at:upto] = np.diff(edge, prepend=0)
                at = upto
            first = pa.array(np.concatenate([[0], np.cumsum(counts)]))
            lists.append(pa.LargeListArray.from_arrays(first, pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))))
        return tuple(lists)

    def encode_a(self, text: bytes) -> np.ndarray:
        return np.array(self.a.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, np.int32)

    def encode_b(self, text: bytes) -> np.ndarray:
        return np.array(self.b.encode(text[1:].decode()), np.int32)


def _ends_word(word: bytes) -> bool:
    """Whether a space after it begins a new word; see spaced_words."""
    return 0x20 < word[-1] != 0x7F and (word[-1] < 0x80 or word[-2] not in b"\xc2\x80\x81\x9a")


def _spelt(ids: pa.LargeListArray, entries: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """What each word's tokens spell, and where each token ends, counted from the first word's first byte."""
    tokens = entries.take(ids.flatten())
    ends = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(tokens)))])
    first = np.asarray(ids.offsets) - ids.offsets[0].as_py()
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[first]), tokens.buffers()[2]]), ends[1:]


def _distinct(group: np.ndarray, ids: np.ndarray, name: str) -> pa.Table:
    """How often each id stands in each group."""
    table = pa.table({"group": group, name: ids.astype(np.int64)})
    return table.group_by(["group", name], use_threads=False).aggregate([(name, "count")])


def align_words(words: list[bytes], encode: Encoder) -> tuple[np.ndarray, pa.LargeStringArray, pa.Table]:
    """Align words that begin with a space.

    Returns for each word n_a, n_b, n_groups, n_links and whether both vocabularies spell it byte for byte (else the
    rest is 0); its groups written as `a1,a2|b1;a3|b2,b3;`; and the linked id pairs as a table of
    word, pair (the A id times 2**PAIR_BITS plus the B id) and links, by word; a pair may come several times.
    """
    a, b = encode(words)
    given = pa.array(words, pa.large_binary())
    good = np.asarray(pc.and_(pc.equal(_spelt(a, encode.a_bytes)[0], given), pc.equal(_spelt(b, encode.b_bytes)[0], given)))
    where = np.flatnonzero(good)
    a, b = a.take(pa.array(where)), b.take(pa.array(where))
    a_end, b_end = _spelt(a, encode.a_bytes)[1], _spelt(b, encode.b_bytes)[1]
    a_ids, b_ids = np.asarray(a.flatten()), np.asarray(b.flatten())

    left, right = pa.table({"end": a_end, "a": np.arange(len(a_end))}), pa.table({"end": b_end, "b": np.arange(len(b_end))})
    cuts = left.join(right, "end", join_type="inner", use_threads=False)
    a_cut, b_cut = np.zeros(len(a_end) + 1, np.int64), np.zeros(len(b_end) + 1, np.int64)
    a_cut[np.asarray(cuts["a"]) + 1] = 1
    b_cut[np.asarray(cuts["b"]) + 1] = 1
    a_group, b_group = np.cumsum(a_cut)[:-1], np.cumsum(b_cut)[:-1]
    groups = len(cuts)
    word = np.zeros(groups, np.int64)
    word[a_group] = where[np.asarray(pc.list_parent_indices(a))]

    n_a, n_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    counts = np.zeros((len(words), 5), np.int64)
    for k, values in enumerate((n_a, n_b, np.ones(groups), n_a * n_b)):
        counts[:, k] = np.bincount(word, values, len(words))
    counts[:, 4] = good

    few = n_a * n_b <= FEW_PAIRS
    a_first, b_first, pairs_of = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b, np.where(few, n_a * n_b, 0)
    group = np.repeat(np.arange(groups), pairs_of)
    k = np.arange(len(group)) - np.repeat(np.cumsum(pairs_of) - pairs_of, pairs_of)
    links = [pa.table({"word": word[group], "pair": (a_ids[a_first[group] + k // n_b[group]].astype(np.int64) << PAIR_BITS) + b_ids[b_first[group] + k % n_b[group]],
                       "links": np.ones(len(group), np.int64)})]
    if not few.all():  # long groups repeat their ids: pair the different ones
        a_many, b_many = ~few[a_group], ~few[b_group]
        linked = _distinct(a_group[a_many], a_ids[a_many], "a").join(_distinct(b_group[b_many], b_ids[b_many], "b"), "group", join_type="inner", use_threads=False)
        links.append(pa.table({"word": word[np.asarray(linked["group"])], "pair": (np.asarray(linked["a"]) << PAIR_BITS) + np.asarray(linked["b"]),
                               "links": np.asarray(linked["a_count"]) * np.asarray(linked["b_count"])}))
    links = pa.concat_tables(links)
    links = links if few.all() else links.sort_by("word")

    # each group's A ids, then its B ids, with the mark that follows each
    ids, mark = np.zeros(len(a_ids) + len(b_ids), np.int32), np.zeros(len(a_ids) + len(b_ids), np.int8)
    for own, at, size, bar in ((a_ids, np.arange(len(a_ids)) + b_first[a_group], a_first + b_first + n_a, 1), (b_ids, np.arange(len(b_ids)) + (a_first + n_a)[b_group], a_first + b_first + n_a + n_b, 2)):
        ids[at] = own
        mark[size - 1] = bar
    written = pc.binary_join_element_wise(pa.array(ids).cast(pa.large_string()), pa.array([",", "|", ";"], pa.large_string()).take(pa.array(mark)), pa.scalar("", pa.large_string()))
    edge = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(written)))])[np.concatenate([[0], np.cumsum(counts[:, 0] + counts[:, 1])])]
    return counts, pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(edge), written.buffers()[2]]), links


class Aligner:
    """Aligns whole texts, keeping what it learnt about the words it met."""

    def __init__(self, byte_spec: bytes, piece_spec: bytes) -> None:
        self.encode = Encoder(byte_spec, piece_spec)
        self.cache = WordCache(self.learn, 500_000)

    def learn(self, words: list[bytes]) -> np.ndarray:
        """The counts of each word, then the number of its written groups, and where its pairs begin and how many they are."""
        if not words:
            self.written, self.pairs, self.links = pa.array([], pa.large_string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
            return np.zeros((0, 8), np.int64)
        counts, written, links = align_words(words, self.encode)
        size = np.bincount(np.asarray(links["word"]), minlength=len(words))
        place = np.stack([len(self.written) + np.arange(len(words)), len(self.pairs) + np.cumsum(size) - size, size], 1)
        self.written = pa.concat_arrays([self.written, written])
        self.pairs = np.concatenate([self.pairs, np.asarray(links["pair"])])
        self.links = np.concatenate([self.links, np.asarray(links["links"])])
        return np.concatenate([counts, place], 1)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, list[str], pa.Table]:
        """Per text n_a, n_b, n_groups and n_links; the digest of its groups; and its linked id pairs: text, pair and links, by text."""
        words = spaced_words(texts)
        values, inverse = self.cache.distinct_values(words)
        text = words.text_of_word
        good = np.bincount(text, values[inverse, 4] == 0, len(texts)) == 0
        good &= np.asarray(pc.fill_null(pc.binary_length(texts), 0)) > 0
        counts = np.stack([np.bincount(text, values[inverse, k], len(texts)) for k in range(4)], 1).astype(np.int64) * good[:, None]

        written = self.written.take(pa.array(values[inverse, 5]))
        ends = np.frombuffer(written.buffers()[1], np.int64)[written.offset : written.offset + len(written) + 1][words.first]
        data = memoryview(written.buffers()[2] or b"")
        digest = [hashlib.sha256(data[s : e - 1]).hexdigest() if g else "" for s, e, g in zip(ends, ends[1:], good.tolist(), strict=False)]

        keep = good[text]
        often = pa.table({"text": text[keep], "word": inverse[keep]}).group_by(["text", "word"], use_threads=False).aggregate([("word", "count")])
        begin, size = values[np.asarray(often["word"]), 6], values[np.asarray(often["word"]), 7]
        at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        links = pa.table({"text": np.repeat(np.asarray(often["text"]), size), "pair": self.pairs[at], "links": self.links[at] * np.repeat(np.asarray(often["word_count"]), size)})
        return counts, digest, links.group_by(["text", "pair"], use_threads=False).aggregate([("links", "sum")]).sort_by("text")


@lru_cache(1)
def aligner(byte_spec: bytes, piece_spec: bytes) -> Aligner:
    """Kept by a worker for its next tasks."""
    return Aligner(byte_spec, piece_spec)


def spaced_words(texts: pa.Array) -> Words:
    """Every text with a space before it, cut before each space that follows a word.

    Two bytes tell a word's end: the last is no ASCII white space and no end of a longer white-space character
    (those have C2, 80, 81 or 9A before their last byte). A few words are thereby left uncut, which does no harm.
    """
    texts = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    word_end = (data > 0x20) & (data != 0x7F)
    word_end[1:] &= (data[1:] < 0x80) | ~np.isin(data[:-1], [0xC2, 0x80, 0x81, 0x9A])
    start = np.zeros(len(data), bool)
    start[1:] = (data[1:] == 0x20) & word_end[:-1]
    start[offsets[:-1]] = True
    start = np.flatnonzero(start)
    end = np.append(start[1:], len(data))
    return Words(data, start, end, span_hashes(data, start, end), np.searchsorted(start, offsets))


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_vocabulary: str | None = None, piece_vocabulary: str | None = None) -> DataFrame:
    """Per row of docs: id, n_a and n_b (tokens), n_groups, n_links, n_best, count_sum and groups_sha256.

    The count of an id pair is the number of rows that link it somewhere. n_best counts the links whose
    pair has the highest count of all pairs with its A id, ties included; count_sum adds up the
    counts of all links. Null and empty texts, and those that a vocabulary cannot spell (one that holds
    U+2581, say), have no tokens: all zeros and an empty digest. Rows with a null or
    repeated id are rows like others; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    spec = context.broadcast((read_model(byte_vocabulary or tokenizer_path(BYTE_VOCABULARY)), read_model(piece_vocabulary or tokenizer_path(PIECE_VOCABULARY))))
    docs = texts_of(docs, id_col, text_col)
    id_type = docs.schema["id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(*spec.value)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, "text"):
                if not piece.num_rows:
                    continue
                counts, digest, links = align(piece.column("text"))
                # the block's own list of pairs, on its first row; texts refer to it by place
                coded = pc.dictionary_encode(links["pair"].combine_chunks())
                own = pa.array([0] + [len(coded.dictionary)] * len(piece), pa.int32())
                rows = np.bincount(np.asarray(coded.indices), minlength=len(coded.dictionary))
                ends = pa.array(np.searchsorted(np.asarray(links["text"]), np.arange(len(piece) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), *(pa.array(c) for c in counts.T.copy()), pa.array(digest), pa.array(np.full(len(piece), block)),
                     pa.ListArray.from_arrays(ends, coded.indices), pa.ListArray.from_arrays(ends, links["links_sum"].combine_chunks().cast(pa.int32())),
                     pa.ListArray.from_arrays(own, coded.dictionary), pa.ListArray.from_arrays(own, pa.array(rows.astype(np.int32)))],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "places", "links", "pairs", "pair_rows"])
                block += 1

    aligned = saved(docs.mapInArrow(blocks, f"id {id_type}, {counts}, block long, places array<int>, links array<int>, pairs array<long>, pair_rows array<int>"), "aligned")

    own = aligned.where(F.size("pairs") > 0).select("block", F.posexplode(F.arrays_zip("pairs", "pair_rows")).alias("place", "p")).select("block", "place", "p.*")
    total = own.groupBy("pairs").agg(F.sum("pair_rows").alias("count"))
    a_id = F.shiftright("pairs", PAIR_BITS)
    total = saved(total.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(a_id))), "pair-counts")
    totals = own.join(total, "pairs").select(F.col("block").alias("own_block"), "place", "count", "best")

    def look_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(totals["place"]))
        count, best = (np.asarray(totals[c])[order].astype(np.int64) for c in ("count", "best"))
        places, links = texts["places"].combine_chunks(), np.asarray(texts["links"].combine_chunks().flatten()).astype(np.int64)
        at, first = np.asarray(places.flatten()), np.asarray(places.offsets) - places.offsets[0].as_py()

        def sums(values: np.ndarray) -> pa.Array:
            upto = np.concatenate([[0], np.cumsum(values)])
            return pa.array(upto[first[1:]] - upto[first[:-1]])

        return pa.table([*(texts[c] for c in ("id", "n_a", "n_b", "n_groups", "n_links")), sums(links * best[at]), sums(links * count[at]), texts["groups_sha256"]],
                        ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    texts = aligned.drop("pairs", "pair_rows")
    looked_up = texts.groupBy("block").cogroup(totals.groupBy("own_block")).applyInArrow(look_up, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return looked_up.withColumnRenamed("id", id_col)
