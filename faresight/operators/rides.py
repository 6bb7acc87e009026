"""Typed views of historical rides and of decoded feed lines."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.parsing import (
    RIDE_FIELDS,
    decode_ride,
    parse_decimal,
    parse_event_time,
)

MEASURE_COLUMNS = ("distance_km", "fare_amount")


def cast_measures(history: DataFrame, columns: Iterable[str] = MEASURE_COLUMNS) -> DataFrame:
    """Replace the text distance and fare columns by doubles (unreadable -> NULL)."""
    parsed = F.struct(*[parse_decimal(c).alias(c) for c in columns])
    others = [c for c in history.columns if c not in set(columns)]
    # inline keeps later filters and projections from parsing the text again
    return history.select(*others, F.inline(F.array(parsed))).select(history.columns)


def with_event_time(rides: DataFrame, source: str = "timestamp",
                    target: str = "event_time") -> DataFrame:
    """Add the parsed event time next to the original time text."""
    return rides.withColumn(target, parse_event_time(source))


def decode_feed(lines: DataFrame, value: str = "value", target: str = "ride",
                keep: Iterable[str] = ()) -> DataFrame:
    """Decode each raw line into one nested ride record, dropping the raw text."""
    return lines.select(*keep, decode_ride(value).alias(target))


def flatten_rides(decoded: DataFrame, ride: str = "ride", keep: Iterable[str] = ()) -> DataFrame:
    """Lift the decoded ride fields to top-level columns."""
    return decoded.select(*keep, *[F.col(f"{ride}.{name}").alias(name) for name in RIDE_FIELDS])


def feed_rides(lines: DataFrame, value: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """Raw feed lines -> flat ride columns (trip_id, driver_id, distance_km, ...).

    Each line is parsed once: later filters and projections read the columns
    that ``inline`` gives and never the line itself.
    """
    return lines.select(*keep, F.inline(F.array(decode_ride(value))))


def history_rides(history: DataFrame) -> DataFrame:
    """All-text ride history -> parsed measures plus event_time; text ids kept."""
    return with_event_time(cast_measures(history))
