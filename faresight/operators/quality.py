"""Set aside input that a model cannot use, with the reason, instead of failing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.parsing import RIDE_FIELDS, decode_ride, parse_decimal, ride_fields
from faresight.operators.joins import join_small

HISTORY_COLUMNS = ("trip_id", "driver_id", "distance_km", "fare_amount", "timestamp")


def invalid_history(history: DataFrame) -> DataFrame:
    """History rows whose distance or fare is unreadable, original text kept.

    reason is ``bad_distance`` when the distance is unreadable, else ``bad_fare``.
    Negative or zero values are readable and stay out of this set.
    """
    distance = parse_decimal("distance_km")
    fare = parse_decimal("fare_amount")
    reason = F.when(distance.isNull(), F.lit("bad_distance")).otherwise(F.lit("bad_fare"))
    return (history.where(distance.isNull() | fare.isNull())
            .select(*HISTORY_COLUMNS, reason.alias("reason")))


def unscorable_lines(lines: DataFrame, value: str = "value",
                     keep: tuple[str, ...] = ("line_id", "batch_id")) -> DataFrame:
    """Feed lines without a usable distance, raw text kept, with the reason.

    ``unreadable`` when no ride field could be read at all (junk, empty or
    cut-off lines, objects without a known key), else ``no_distance``.
    """
    ride = decode_ride(value)
    nothing = F.lit(True)
    for name in RIDE_FIELDS:
        nothing = nothing & ride[name].isNull()
    reason = F.when(nothing, F.lit("unreadable")).otherwise(F.lit("no_distance"))
    return (lines.where(ride["distance_km"].isNull())
            .select(*keep, value, reason.alias("reason")))


def repeated_lines(feed: DataFrame) -> DataFrame:
    """Each delivery of a line after its first, with the line and batch of the first.

    Lines are the same if their text is, byte for byte. Deliveries go by batch, then line. The lines delivered
    more than once are few; they are found by a digest, combined before any shuffle, and
    joined back without moving the feed, so a text that fills much of the feed is no one task's work.
    trip_id tells repeated rides from repeated junk.
    """
    lines = feed.select("line_id", "batch_id", "value", F.unhex(F.sha2("value", 256)).alias("digest"))
    deliveries = lines.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("batch_id", "line_id")).alias("first"))
    repeated = join_small(lines, deliveries.where("n > 1").select("digest", "first"), "digest", row_limit=500_000)
    return (repeated.where(F.struct("batch_id", "line_id") != F.col("first"))
            .select("line_id", "batch_id", F.col("first.line_id").alias("first_line_id"), F.col("first.batch_id").alias("first_batch_id"),
                    ride_fields("value")["trip_id"].alias("trip_id")))
