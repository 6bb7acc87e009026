"""Log probability of texts under a word model and under a subword lattice model.

Both are learnt from the documents themselves. The subword model sums over all segmentations of
each word into pieces of a public vocabulary, so a word never seen before still gets a fair value.

Texts are first indexed in blocks: each block lists its different words once, and its texts as
numbers into that list. Counts and piece paths are then worked out once for every different word
of the corpus, in a table that grows with it, and come back to the blocks through a join. A word
found in every text is one row per block there, so frequent words make no task large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm.language_id import held_out
from faresight.llm.lattice import VOCABULARY, Lattice, fit_pieces, in_runs, vocabulary_pieces
from faresight.llm.tables import saved, texts_of
from faresight.llm.tokenizer_files import tokenizer_path
from faresight.llm.words import distinct, pieces, split_words

BLOCK_BYTES = 6 << 20
"""Bytes of text in a block, about; bounds what a task holds of it."""


def index_blocks(texts: DataFrame) -> DataFrame:
    """Blocks of texts (id, text, held): ids, held, first and word (numbers of their words, compressed), words and times (in texts not held out)."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", BLOCK_BYTES):
                words = split_words(piece.column("text"))
                _, where, inverse = distinct(words.hash)
                # frequent words get small numbers, which take less room in the table
                order = np.argsort(-np.bincount(inverse, minlength=len(where)), kind="stable")
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                where, inverse = where[order], place[inverse]
                data = words.data.tobytes()
                found = [data[a:b] for a, b in zip(words.start[where].tolist(), words.end[where].tolist(), strict=True)]
                learnt = np.repeat(~piece.column("held").to_numpy(zero_copy_only=False), words.counts)
                times = np.bincount(inverse[learnt], minlength=len(where))
                one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                yield pa.RecordBatch.from_arrays(
                    [one(piece.column("id")), one(piece.column("held")), one(pa.array(words.first.astype(np.int32))), pa.array([pa.compress(inverse.astype(np.int32).tobytes(), "zstd", asbytes=True)], pa.binary()), one(pa.array(found, pa.binary())), one(pa.array(times))],
                    ["ids", "held", "first", "word", "words", "times"])

    kind = texts.schema["id"].dataType.simpleString()
    blocks = texts.mapInArrow(index, f"ids array<{kind}>, held array<boolean>, first array<int>, word binary, words array<binary>, times array<long>")
    return saved(blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int = 5, vocabulary: str | None = None) -> DataFrame:
    """Learn from all but one of `parts` parts of docs, then score every row.

    Returns id, held_out, n_tokens, n_known (tokens seen in learning), train_tokens, base_score (the
    smoothed word model) and score (the lattice model), both as log10. Tokens are the words, with A-Z
    lower-cased, and one end per text. A null or empty text is its end alone. Ids may be null (such rows
    are learnt from) or repeated; other columns are ignored.
    """
    texts = texts_of(docs, id_col, text_col).withColumn("held", held_out(F.col("id"), parts))
    kind = texts.schema["id"].dataType.simpleString()
    blocks = index_blocks(texts)
    counts = blocks.select(F.explode(F.arrays_zip("words", "times")).alias("w")).groupBy(F.col("w.words").alias("word")).agg(F.sum("w.times").alias("times"))
    counts = saved(counts.withColumn("group", F.lit(0)), "word-counts")
    size = counts.agg(F.sum("times").alias("tokens"), F.count(F.when(F.col("times") > 0, 1)).alias("words")).first()
    ends = blocks.select(F.sum(F.size(F.filter("held", lambda h: ~h)))).first()[0] or 0
    tokens, different = (size["tokens"] or 0) + ends, size["words"] + (ends > 0)

    found = vocabulary_pieces(vocabulary or tokenizer_path(VOCABULARY))
    log_p, steps = fit_pieces(counts.where("times > 0"), found)
    end_p = (ends + 0.5) / (steps[0] + ends + 1)
    state = docs.sparkSession.sparkContext.broadcast((found, log_p + np.log1p(-end_p)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, log_p = state.value
        lattice = Lattice(found)
        for batch in batches:
            words = batch.column("word").to_pylist()
            value = np.concatenate([np.zeros(0), *(lattice.forward(words[run], log_p)[:, 0] for run in in_runs(words))])
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("times"), pa.array(value / np.log(10))], ["word", "times", "value"])

    weighed = saved(counts.mapInArrow(weigh, "word binary, times long, value double"), "word-values")
    asked = blocks.select("block", F.posexplode("words").alias("number", "word"))
    answers = asked.join(weighed, "word").groupBy("block").agg(F.collect_list(F.struct("number", "times", "value")).alias("answers"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = lambda c: np.log10((c + 0.5) / (tokens + 0.5 * (different + 1)))
        for batch in batches:
            for k in range(len(batch)):
                ids, held, first, answers = (batch.column(c)[k].values for c in ("ids", "held", "first", "answers"))
                first = first.to_numpy()
                word = np.frombuffer(pa.decompress(batch.column("word")[k].as_py(), 4 * int(first[-1]), "zstd", asbytes=True), np.int32)
                times, value = np.zeros((2, 0 if answers is None else len(answers)))
                if answers is not None:
                    number = answers.field("number").to_numpy()
                    times[number], value[number] = answers.field("times").to_numpy(), answers.field("value").to_numpy()
                sums = [np.concatenate([[0], np.cumsum(v[word])]) for v in (times > 0, base(times), value)]
                known, plain, lattice = (s[first[1:]] - s[first[:-1]] for s in sums)
                n = len(ids)
                yield pa.RecordBatch.from_arrays(
                    [ids, held, pa.array(np.diff(first).astype(np.int64) + 1), pa.array(known.astype(np.int64) + (ends > 0)), pa.array(np.full(n, tokens, np.int64)), pa.array(plain + base(ends)), pa.array(lattice + np.log10(end_p))],
                    ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    placed = blocks.select("block", "ids", "held", "first", "word").join(answers, "block", "left").drop("block")
    scored = placed.mapInArrow(score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
