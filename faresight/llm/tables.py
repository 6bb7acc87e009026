"""Intermediate tables of the text jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage, so that what follows neither repeats the work nor depends on
    executors that may be lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_texts(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under names that nothing else in the table can clash with."""
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
