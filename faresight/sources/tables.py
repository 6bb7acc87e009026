"""The Parquet tables the jobs read: ride_history, ride_feed, fare_models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY = "ride_history"
FEED = "ride_feed"
MODELS = "fare_models"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
