"""Tell the language of a text from the probability of its words, summed over all segmentations.

Each language has its own probabilities for the pieces of one public vocabulary. A text's
likelihood is the product over its words; the language with the largest one is the answer, and
its share of the sum over languages the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.lattice import VOCABULARY, Lattice, fit_pieces, in_runs, vocabulary_pieces
from faresight.llm.tables import saved, texts_of
from faresight.llm.tokenizer_files import tokenizer_path
from faresight.llm.words import WordCache, distinct, pieces, split_words

SAMPLE = 1_000
"""Different labelled texts per language that the piece probabilities are fitted on, about, at most."""


def held_out(id_col: Column, parts: int, part: int = 1) -> Column:
    """Whether an id belongs to the part of the documents that nothing is learnt from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts == part, F.lit(False))


def word_counts(texts: DataFrame) -> DataFrame:
    """word, group and times over texts with the columns text and group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                group = piece.column("group").to_numpy()
                words = split_words(piece.column("text"))
                of_word = np.repeat(group, words.counts)
                _, where, inverse = distinct(words.hash + of_word.astype(np.uint64))
                data = words.data.tobytes()
                found = [data[a:b] for a, b in zip(words.start[where].tolist(), words.end[where].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(of_word[where].astype(np.int32)), pa.array(np.bincount(inverse, minlength=len(where)))], ["word", "group", "times"])

    return texts.mapInArrow(count, "word binary, group int, times long").groupBy("word", "group").agg(F.sum("times").alias("times"))


def learn_languages(labelled: DataFrame, vocabulary: str | None = None, sample: int = SAMPLE) -> tuple[list[str], list[bytes], np.ndarray]:
    """Languages, pieces and log probabilities from a table of text and lang; `sample` different texts per language, chosen by hash."""
    labelled = labelled.where("text is not null and lang is not null")
    # copies of a text share its place in the hash order, so they count once
    counts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("texts")).collect()}
    names = sorted(counts)
    found = vocabulary_pieces(vocabulary or tokenizer_path(VOCABULARY))
    if not names:
        return [], found, np.zeros((len(found), 0))
    # a little more than the share needed; every text has its own fixed place in the hash order
    rank = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(x for name in names for x in (F.lit(name), F.lit(min(1.0, sample / counts[name])))))
    number = F.create_map(*(x for k, name in enumerate(names) for x in (F.lit(name), F.lit(k))))
    chosen = labelled.where(rank < share[F.col("lang")]).select("text", number[F.col("lang")].alias("group")).distinct()
    return names, found, fit_pieces(saved(word_counts(chosen), "language-words"), found, len(names))[0]


def predict_languages(docs: DataFrame, model: tuple[list[str], list[bytes], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: its id, lang_pred and score (0 to 1).

    The answer is `und`, with score 0, for a text that is null or has no letter, or if no language was
    learnt. Ties go to the first language by name. Ids may be null or repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, found, log_p = shared.value
        lattice = Lattice(found)

        def score(words: list[bytes]) -> np.ndarray:
            return np.concatenate([np.zeros((0, len(names))), *(lattice.forward(words[run], log_p) for run in in_runs(words))])

        cache = WordCache(score)
        for batch in batches:
            for piece in pieces(batch, "text"):
                texts = piece.column("text")
                letter = np.fromiter((any(map(str.isalpha, t or "")) for t in texts.to_pylist()), bool, len(texts))
                words = split_words(texts)
                values, inverse = cache.distinct_values(words)
                answer, sure = np.full(len(texts), "und", object), np.zeros(len(texts))
                if names:
                    total = np.concatenate([np.zeros((1, len(names))), np.cumsum(values[inverse], 0)])
                    likely = total[words.first[1:]] - total[words.first[:-1]]
                    best = likely.argmax(1)
                    share = 1 / np.exp(likely - likely.max(1, keepdims=True)).sum(1)
                    answer[letter], sure[letter] = np.array(names, object)[best][letter], share[letter]
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(answer, pa.string()), pa.array(sure)], ["id", "lang_pred", "score"])

    texts = texts_of(docs, id_col, text_col)
    return texts.mapInArrow(predict, f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", parts: int = 3) -> DataFrame:
    """Learn from all but one of `parts` parts of docs, then predict every row: id, held_out, lang_pred, score."""
    known = docs.where(~held_out(F.col(f"`{id_col}`"), parts)).select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang"))
    predicted = predict_languages(docs, learn_languages(known), id_col, text_col)
    return predicted.select(id_col, held_out(F.col(f"`{id_col}`"), parts).alias("held_out"), "lang_pred", "score")
