"""Alerts on live rides: each trip whose fare lies far from what its distance predicts, once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from faresight.operators.models import LinearModel
from faresight.streaming.live import score_fare_lines

ALERT = "line_id bigint, trip_id string, driver_id int, distance_km double, fare_amount double, predicted_fare double, deviation double"
COLUMNS = [f.split(" ")[0] for f in ALERT.split(", ")]


def first_of_trip(key: tuple, found: Iterator[pd.DataFrame], told: GroupState) -> Iterator[pd.DataFrame]:
    """The trip's first anomalous line, unless an alert on the trip went out before."""
    lines = pd.concat(found)
    if not told.exists:
        told.update((True,))
        first = lines.sort_values(["batch_id", "line_id"]).head(1)[COLUMNS]
        yield first.astype({"driver_id": "Int32"})


def fare_alerts(lines: DataFrame, model: LinearModel, limit: float) -> DataFrame:
    """Rides of the feed whose fare deviates from the prediction by more than ``limit``, one for each trip.

    Rides are scored and filtered as they are read; only anomalous ones are shuffled and leave a mark in the state, which lasts for
    the life of the checkpoint. So neither a later micro-batch, nor a restart, nor a line delivered
    again alerts twice. Lines without a trip cannot be told from each other and alert one by one. Feed batches
    must arrive in order and whole for the alert to be the trip's very first line.
    """
    scored = score_fare_lines(lines, model, handle_invalid="skip", keep=("line_id", "batch_id"))
    trip = F.coalesce(F.concat(F.lit("trip "), "trip_id"), F.concat(F.lit("line "), F.col("line_id").cast("string")))
    odd = scored.where(F.col("deviation") > F.lit(float(limit))).withColumn("alert_on", trip)
    return odd.groupBy("alert_on").applyInPandasWithState(first_of_trip, ALERT, "told boolean", "append", "NoTimeout")
