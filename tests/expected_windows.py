"""The windows that a live job should emit, computed from the whole feed as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_watermark(marks: DataFrame) -> DataFrame:
    """One row, one column: the watermark after the last batch (a scalar subquery)."""
    return marks.agg(F.max_by("watermark", "k").alias("final_watermark"))
