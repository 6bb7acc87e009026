"""Each text operator over the documents of a folder of tables, with its usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.llm import byte_bpe, decontamination, language_id, line_dedup, lm_scoring, ngram_join, packing, quality_rules, secret_scan, token_alignment, token_counts
from faresight.llm.tables import read_texts


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, also if some of their words were changed."""
    return decontamination.find_leaks(read_texts(spark, tables_dir), read_texts(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.near_duplicates(read_texts(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of each document, and whether the quality rules keep it."""
    return quality_rules.judge(read_texts(spark, tables_dir))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of those with a known one."""
    return language_id.identify(read_texts(spark, tables_dir))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where credentials stand in each document."""
    return secret_scan.secret_digests(read_texts(spark, tables_dir))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.count_tokens(read_texts(spark, tables_dir))


def lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under models learnt from four fifths of them."""
    return lm_scoring.score_texts(read_texts(spark, tables_dir))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequences that documents are packed into, with a checksum of their token ids."""
    return packing.piece_digests(packing.pack(read_texts(spark, tables_dir)))


def kept_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the lines that many share."""
    return line_dedup.line_digests(read_texts(spark, tables_dir))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie against each other in each document."""
    return token_alignment.align_tokens(read_texts(spark, tables_dir))


def byte_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level tokens of each document, decoded again."""
    return byte_bpe.code_digests(byte_bpe.encode_texts(read_texts(spark, tables_dir)))
