"""Late rides of the live trend: kept by a stream of their own, then added to the windows that missed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators.joins import join_small
from faresight.operators.windows import SLIDE, WINDOW
from faresight.streaming.live import decoded_rides_with_time

LATE_COLUMNS = ("line_id", "batch_id", "trip_id", "event_time", "fare_amount", "late_cutoff")


def late_rides(lines: DataFrame, cutoffs: DataFrame, slide: str = SLIDE) -> DataFrame:
    """The rides that came after at least one of their windows had closed.

    ``cutoffs`` (``batch_id``, ``late_cutoff``) says up to which window end each feed batch came too late.
    Stateless. The first of a ride's windows to close ends at the next multiple of ``slide``.
    """
    rides = join_small(decoded_rides_with_time(lines, keep=("line_id", "batch_id")), cutoffs.select("batch_id", "late_cutoff"), "batch_id", materialize=False)
    first = rides.withColumn("step", F.window("event_time", slide))
    return first.where(F.col("step.end") <= F.col("late_cutoff")).select(*LATE_COLUMNS)


def corrected_windows(late: DataFrame, published: DataFrame, size: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Each window that missed late rides: how many, its mean fare as published and that of all its rides.

    ``published`` holds the live windows with ``num_fares``. A window whose rides were all late has none there.
    """
    placed = late.select(F.window("event_time", size, slide).alias("window"), "fare_amount", "late_cutoff")
    missed = (placed.where(F.col("window.end") <= F.col("late_cutoff")).groupBy(F.col("window.start").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("late_rides"), F.count("fare_amount").alias("late_fares"), F.sum("fare_amount").alias("late_sum")))
    both = missed.join(published.select("window_start", "avg_fare", "num_fares"), "window_start", "left")
    fares = F.coalesce("num_fares", F.lit(0)) + F.col("late_fares")
    total = F.coalesce(F.col("avg_fare") * F.col("num_fares"), F.lit(0.0)) + F.coalesce("late_sum", F.lit(0.0))
    return both.select("window_start", "late_rides", F.col("avg_fare").alias("live_avg_fare"), F.when(fares > 0, total / fares).alias("corrected_avg_fare"))
