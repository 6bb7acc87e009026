"""Ride history exported as CSV: header names the columns, every value is text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY_COLUMNS = ("trip_id", "driver_id", "distance_km", "fare_amount", "timestamp")


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports of ride history without type inference.

    Column names come from the header; values keep their characters and
    surrounding white space; empty fields, quoted or not, read as NULL.
    """
    return (spark.read
            .option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
