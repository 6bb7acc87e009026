"""Small feeds and histories built by the tests (all rides are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "line_id bigint, batch_id bigint, received_at timestamp, value string"
HISTORY_SCHEMA = "trip_id string, driver_id string, distance_km string, fare_amount string, timestamp string"

DAY = dt.datetime(2024, 1, 1)


def at(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s)


def ride_line(trip: str, time: dt.datetime, fare: float, distance: float = 2.5,
              driver: int = 7) -> str:
    return json.dumps({"trip_id": trip, "driver_id": driver, "distance_km": distance,
                       "fare_amount": fare, "timestamp": time.strftime("%Y-%m-%d %H:%M:%S")})


def feed_frame(spark: SparkSession, batches: list[list[str]]) -> DataFrame:
    """One row per line; batch i holds the lines of batches[i]."""
    rows, line_id = [], 0
    for batch_id, lines in enumerate(batches):
        for value in lines:
            line_id += 1
            rows.append((line_id, batch_id, DAY + dt.timedelta(minutes=batch_id), value))
    return spark.createDataFrame(rows, FEED_SCHEMA)


# The late-data scenario: 5-minute windows sliding by 1 minute, 1-minute watermark.
LATE_DATA_BATCHES = [
    [ride_line("a", at("00:00:30"), 10.0)],
    [ride_line("b", at("00:06:00"), 20.0)],
    [ride_line("c", at("00:06:10"), 40.0)],
    [ride_line("d", at("00:00:40"), 999.0), ride_line("e", at("00:04:30"), 60.0)],
    [ride_line("f", at("00:12:00"), 70.0)],
]

# Window end (minutes after midnight) -> mean fare the live job emits.
LATE_DATA_EXPECTED = {1: 10.0, 2: 10.0, 3: 10.0, 4: 10.0, 5: 10.0, 6: 60.0,
                      7: 40.0, 8: 40.0, 9: 40.0, 10: 30.0, 11: 30.0}
