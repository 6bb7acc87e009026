"""One clean, typed table of all rides, in which every trip stands once with its latest record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.parsing import parse_integer
from faresight.operators.rides import feed_rides, history_rides, with_event_time
from faresight.session import checkpoint_root
from faresight.sources.stored_parts import StoredParts

RIDES = "trip_id string, driver_id int, distance_km double, fare_amount double, event_time timestamp"
# Where a record came from decides which one is the latest; history has neither number and comes first.
ARRIVAL = "batch_id bigint, line_id bigint"


def ride_archive_at(spark: SparkSession, location: str) -> StoredParts:
    """The archive at a location, in one part for each day of the rides and one for rides without a time."""
    return StoredParts(spark, location, f"{RIDES}, {ARRIVAL}")


def history_records(history: DataFrame) -> DataFrame:
    rides = history_rides(history).withColumn("driver_id", parse_integer("driver_id"))
    return rides.select("trip_id", "driver_id", "distance_km", "fare_amount", "event_time", F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("bigint").alias("line_id"))


def feed_records(feed: DataFrame) -> DataFrame:
    rides = with_event_time(feed_rides(feed, keep=["batch_id", "line_id"]))
    return rides.select("trip_id", "driver_id", "distance_km", "fare_amount", "event_time", "batch_id", "line_id")


def lines_without_trip(feed: DataFrame) -> DataFrame:
    """Feed lines that name no trip and so belong to none, as they came."""
    rides = feed_rides(feed, keep=["line_id", "batch_id", "value"])
    return rides.where(F.col("trip_id").isNull()).select("line_id", "batch_id", "value")


def merge_rides(archive: StoredParts, records: DataFrame, load: str) -> int:
    """Bring records into the archive and return how many trips that added or changed.

    A trip's latest record counts as a whole, its missing values included, whatever the order in which records are merged. Days
    on which nothing changes are not written again; records without a trip are ignored. ``load`` names this set of
    records; merging it again changes nothing.
    """
    if load in archive.loads():
        return 0
    checkpoint_root(archive.spark)
    others = [c for c in records.columns if c not in ("trip_id", "batch_id", "line_id")]
    newest = F.max(F.struct("batch_id", "line_id", *others)).alias("r")
    latest = records.where(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(newest).select("trip_id", "r.*")

    day = F.coalesce(F.date_format("event_time", "yyyy-MM-dd"), F.lit("none"))
    stored = archive.read().select("trip_id", day.alias("old_day"), F.struct("batch_id", "line_id").alias("old"))
    is_newer = F.col("old").isNull() | (F.struct("batch_id", "line_id") > F.col("old"))
    changed = latest.join(stored, "trip_id", "left").where(is_newer).drop("old").checkpoint()
    days = {d for r in changed.select(day.alias("day"), "old_day").distinct().collect() for d in r if d is not None}
    count = changed.count()
    if count:
        kept = archive.read(sorted(days)).join(changed.select("trip_id"), "trip_id", "left_anti")
        archive.replace(kept.unionByName(changed.drop("old_day")), day, load, emptied=sorted(days))
    return count
