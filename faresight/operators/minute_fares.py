"""Fares per minute: a small stored table from which window means and trend models follow.

Every span of whole minutes is a sum over its rows, so rides are read once, when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.windows import SLIDE, WINDOW, duration_seconds
from faresight.session import checkpoint_root
from faresight.sources.stored_parts import StoredParts

MINUTES = "minute_start timestamp, num_rides bigint, num_fares bigint, fare_sum double"


def minute_table(spark: SparkSession, location: str) -> StoredParts:
    return StoredParts(spark, location, MINUTES)


def per_minute(rides: DataFrame) -> DataFrame:
    """Rides with an event time, counted per minute: num_rides, num_fares (those with a fare) and fare_sum (NULL without one)."""
    return (rides.where(F.col("event_time").isNotNull())
            .groupBy(F.date_trunc("minute", "event_time").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("num_rides"), F.count("fare_amount").alias("num_fares"), F.sum("fare_amount").alias("fare_sum")))


def add_rides(table: StoredParts, rides: DataFrame, load: str) -> None:
    """Add rides to the stored minutes, late ones too. Only the days they belong to are written anew.

    ``load`` names this set of rides: adding it again, say after a failure, changes nothing.
    """
    if load in table.loads():
        return
    checkpoint_root(table.spark)
    new = per_minute(rides).checkpoint()
    day = F.date_format("minute_start", "yyyy-MM-dd")
    days = [r["day"] for r in new.select(day.alias("day")).distinct().collect()]
    both = table.read(days).unionByName(new)
    total = both.groupBy("minute_start").agg(*(F.sum(c).alias(c) for c in ("num_rides", "num_fares", "fare_sum")))
    table.replace(total, day, load)


def minute_means(minutes: DataFrame, size: str = WINDOW, slide: str | None = SLIDE) -> DataFrame:
    """Mean fare per window of whole minutes, sliding or (``slide=None``) tumbling, from the stored minutes."""
    step = duration_seconds(slide or size) // 60
    length = duration_seconds(size) // 60
    if length % step:
        raise ValueError("window size must be a multiple of the slide")
    bucket = F.floor(F.unix_seconds("minute_start") / (60 * step))
    starts = F.sequence(bucket - length // step + 1, bucket)
    sums = minutes.select(F.explode(starts).alias("at"), "num_fares", "fare_sum").groupBy("at").agg(F.sum("num_fares").alias("n"), F.sum("fare_sum").alias("s"))
    start = F.timestamp_seconds(F.col("at") * (60 * step))
    return sums.select(start.alias("window_start"), (start + F.expr(f"INTERVAL {length} MINUTES")).alias("window_end"), F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_fare"))
