"""Event-time window means of fares and the time-of-day features of a window.

Windows are [start, start + size), aligned to the epoch; rows without an event
time belong to none. A window exists when it holds at least one ride, and its
mean ignores NULL fares (NULL when all are NULL).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = "5 minutes"
SLIDE = "1 minute"
WATERMARK_DELAY = "1 minute"

def duration_seconds(duration: str) -> int:
    """Seconds in a duration such as '5 minutes' or '1 minute'."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return int(amount) * scale


def hour_of_day(c: Column | str) -> Column:
    """Hour (0-23) of a timestamp in the session zone: the trend model's first feature."""
    return F.hour(c)


def minute_of_hour(c: Column | str) -> Column:
    """Minute (0-59) of a timestamp in the session zone: the trend model's second feature."""
    return F.minute(c)


def tumbling_mean(rides: DataFrame, time_col: str = "event_time", value: str = "fare_amount",
                  size: str = WINDOW, out: str = "avg_fare") -> DataFrame:
    """Mean of ``value`` per tumbling window; one partial/final hash aggregate."""
    return (rides.where(F.col(time_col).isNotNull())
            .groupBy(F.window(time_col, size).alias("window"))
            .agg(F.avg(value).alias(out))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), out))


def sliding_mean(rides: DataFrame, time_col: str = "event_time", value: str = "fare_amount",
                 size: str = WINDOW, slide: str = SLIDE, out: str = "avg_fare") -> DataFrame:
    """Mean of ``value`` per sliding window, pre-aggregated per slide step.

    Every window is the union of size/slide consecutive slide-long buckets, so
    rides are first reduced to (sum, count) per bucket with a map-side partial
    aggregate, and only those bucket totals are fanned out to the windows that
    contain them. Rides are read once and never replicated, and the shuffle
    carries one small row per bucket and partition.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    steps = size_s // slide_s
    slide_us = slide_s * 1_000_000
    bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide_us)).cast("long")
    buckets = (rides.where(F.col(time_col).isNotNull())
               .groupBy(bucket.alias("bucket"))
               .agg(F.sum(value).alias("s"), F.count(value).alias("n")))
    fanned = buckets.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    start_bucket = F.col("bucket") - F.col("k")
    per_window = (fanned.groupBy(start_bucket.alias("start_bucket"))
                  .agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    start = F.timestamp_micros(F.col("start_bucket") * F.lit(slide_us))
    return per_window.select(
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {size_s} SECONDS")).alias("window_end"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias(out))


def sliding_assignments(rides: DataFrame, time_col: str = "event_time", size: str = WINDOW,
                        slide: str = SLIDE) -> DataFrame:
    """Each ride with an event time, once per sliding window that contains it."""
    return (rides.where(F.col(time_col).isNotNull())
            .withColumn("window", F.window(time_col, size, slide))
            .withColumn("window_start", F.col("window.start"))
            .withColumn("window_end", F.col("window.end"))
            .drop("window"))


def cycle_features(start: Column | str = "window_start") -> dict[str, Column]:
    """Hour and minute as places on a circle, so that 23:55 lies next to 00:00."""
    hour, minute = hour_of_day(start) * (2 * math.pi / 24), minute_of_hour(start) * (2 * math.pi / 60)
    return {"hour_sin": F.sin(hour), "hour_cos": F.cos(hour), "minute_sin": F.sin(minute), "minute_cos": F.cos(minute)}


def with_time_features(windows: DataFrame, start: str = "window_start") -> DataFrame:
    """Add the time of day of the window start (session zone) in each form that a trend model may take."""
    return windows.withColumns({"hour_of_day": hour_of_day(start),
                                "minute_of_hour": minute_of_hour(start), **cycle_features(start)})
