"""The live fare and trend jobs as streaming DataFrame transforms.

Each function takes a DataFrame of raw feed lines (``value``) and returns the
transformed DataFrame; it works unchanged on a stream or on a table. Start the
result with ``faresight.streaming.sinks.start_append``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators.joins import join_small
from faresight.operators.models import LinearModel
from faresight.operators.rides import feed_rides, with_event_time
from faresight.operators.scoring import score, score_windows
from faresight.operators.windows import SLIDE, WATERMARK_DELAY, WINDOW

SCORED_COLUMNS = ("trip_id", "driver_id", "distance_km", "fare_amount", "predicted_fare", "deviation")


def score_fare_lines(lines: DataFrame, model: LinearModel, handle_invalid: str = "error",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each line and score its ride: predicted fare and deviation.

    Stateless: one row out per ride in, with no shuffle. By default a line
    without a usable distance fails its micro-batch (``error``: nothing of that
    batch is committed); ``skip`` sets such lines aside instead (see
    ``faresight.operators.quality.unscorable_lines`` for the quarantine).
    """
    rides = feed_rides(lines, keep=keep)
    scored = score(rides, model, handle_invalid=handle_invalid)
    return scored.select(*keep, *SCORED_COLUMNS)


def decoded_rides_with_time(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded rides with a parsed ``event_time``; rides without one are dropped."""
    rides = with_event_time(feed_rides(lines, keep=keep))
    return rides.where(F.col("event_time").isNotNull())


def windowed_fares(lines: DataFrame, size: str = WINDOW, slide: str | None = SLIDE,
                   delay: str = WATERMARK_DELAY, cutoffs: DataFrame | None = None,
                   with_count: bool = False) -> DataFrame:
    """Mean fare per event-time window under a watermark, in append mode.

    The watermark trails the greatest event time seen by ``delay``. A window is
    emitted once, when the watermark passes its end, and its state is then
    dropped; rides arriving for a closed window are not counted.

    An archived feed may be replayed with many feed batches per micro-batch. Then
    ``cutoffs`` (``batch_id``, ``late_cutoff``) says which windows were already
    closed for the rides of each batch, so that the result is that of one
    micro-batch per feed batch. No feed batch may be split over two micro-batches.

    ``with_count`` adds ``num_fares``, the number of fares in each mean.
    """
    keep = () if cutoffs is None else ("batch_id",)
    rides = decoded_rides_with_time(lines, keep=keep).withWatermark("event_time", delay)
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    if cutoffs is None:
        windows = rides.select(window.alias("window"), "fare_amount")
    else:
        placed = join_small(rides, cutoffs.select("batch_id", "late_cutoff"), "batch_id",
                            materialize=False)
        windows = (placed.select(window.alias("window"), "fare_amount", "late_cutoff")
                   .where(F.col("late_cutoff").isNull() | (F.col("window.end") > F.col("late_cutoff"))))
    counts = {"num_fares": F.count("fare_amount")} if with_count else {}
    return (windows.groupBy("window")
            .agg(F.avg("fare_amount").alias("avg_fare"), *(c.alias(name) for name, c in counts.items()))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "avg_fare", *counts))


def score_trend_lines(lines: DataFrame, model: LinearModel, size: str = WINDOW,
                      slide: str = SLIDE, delay: str = WATERMARK_DELAY,
                      cutoffs: DataFrame | None = None) -> DataFrame:
    """Closed sliding windows of the feed, each scored with the trend model."""
    return score_windows(windowed_fares(lines, size, slide, delay, cutoffs), model)
