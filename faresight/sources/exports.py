"""History rides in the feed's JSON-lines wire format, for replay through the live path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.parsing import (
    WIRE_TIME_FORMAT,
    parse_decimal,
    parse_event_time,
    parse_integer,
)


def history_to_json_lines(history: DataFrame) -> DataFrame:
    """(trip_id, line): one JSON object per ride in the feed's wire format.

    driver_id is written as a number, distance and fare as numbers, the time as
    ``yyyy-MM-dd HH:mm:ss`` (any fraction dropped); an unreadable value's key is
    left out, exactly as the feed decoder reads a missing key as NULL.
    """
    ride = F.struct(
        F.col("trip_id").alias("trip_id"),
        parse_integer("driver_id").alias("driver_id"),
        parse_decimal("distance_km").alias("distance_km"),
        parse_decimal("fare_amount").alias("fare_amount"),
        F.date_format(parse_event_time("timestamp"), WIRE_TIME_FORMAT).alias("timestamp"),
    )
    return history.select("trip_id", F.to_json(ride, {"ignoreNullFields": "true"}).alias("line"))


def write_json_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write the lines as UTF-8 text files (one line per row) that the feed reader accepts."""
    lines.select(column).write.mode("errorifexists").text(path)
