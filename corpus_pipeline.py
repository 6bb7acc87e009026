"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Between stages they are written as
Parquet under the shared checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.decontamination import find_leaks
from faresight.llm.line_dedup import drop_common_lines
from faresight.llm.ngram_join import near_duplicates
from faresight.llm.packing import pack
from faresight.llm.quality_rules import keep_good
from faresight.llm.tables import read_texts, saved


ROW = "pipeline_row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a saved number for every row, since ids may be null or repeated."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule; scripts without spaces are judged by their characters. Null and empty texts fail."""
    return keep_good(docs, policy="any_script")


def line_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that ten or more documents share. A null text stays null."""
    cut = drop_common_lines(docs)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept_text"))
    new = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.char_length(text)).otherwise(F.col("row.n_chars"))} if "n_chars" in docs.columns else {"text": text}
    return cut.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col("row").getField(c).alias(c) for c in docs.columns))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, one without an id only if none has one."""
    rows = numbered(docs)
    linked = saved(near_duplicates(rows, ROW).where(f"component_id != {ROW}").select(ROW, "component_id"), "linked")
    members = linked.unionByName(linked.select(F.col("component_id").alias(ROW), "component_id").distinct())
    members = saved(members.join(rows.select(ROW, "doc_id"), ROW), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")).select(f"first.{ROW}")
    copies = saved(members.select(ROW).join(first, ROW, "left_anti"), "copies")
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows = numbered(docs)
    leaks = find_leaks(rows, read_texts(spark, tables_dir, "benchmark"), ROW)
    return rows.join(saved(leaks.select(ROW).distinct(), "leaks"), ROW, "left_anti").select(docs.columns)


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining documents in sequences of power-of-two lengths."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", decontamination_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = read_texts(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
