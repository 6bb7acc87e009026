"""Jobs that keep stored tables and models up to date as rides arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.operators import models as M
from faresight.operators import moments as L
from faresight.operators.minute_fares import add_rides, minute_table
from faresight.operators.ride_archive import (
    RIDES,
    feed_records,
    history_records,
    lines_without_trip,
    merge_rides,
    ride_archive_at,
)
from faresight.operators.rides import cast_measures, feed_rides, history_rides, with_event_time
from faresight.plans import sql_parts as P
from faresight.session import checkpoint_root, use_utc, work_dir
from faresight.sources.stored_parts import StoredParts
from faresight.sources.tables import FEED, HISTORY, MODELS, read_table


def ride_archive(spark: SparkSession, tables_dir: str, archive_path: str | None = None, aside_path: str | None = None) -> DataFrame:
    """All rides in one clean table, each trip once: history first, then the feed merged into it.

    Feed lines without a trip are written to ``aside_path``.
    """
    use_utc(spark)
    archive = ride_archive_at(spark, archive_path or work_dir(spark, "ride-archive"))
    merge_rides(archive, history_records(read_table(spark, tables_dir, HISTORY)), "history")
    feed = read_table(spark, tables_dir, FEED)
    merge_rides(archive, feed_records(feed), "feed")
    lines_without_trip(feed).write.mode("append").parquet(aside_path or work_dir(spark, "lines-without-trip"))
    return archive.read().select(*(f.split(" ")[0] for f in RIDES.split(", ")))


def minute_fare_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Fares per minute of history and feed, from which window means and trend models are made."""
    use_utc(spark)
    table = minute_table(spark, table_path or work_dir(spark, "minute-fares"))
    add_rides(table, history_rides(read_table(spark, tables_dir, HISTORY)), "history")
    add_rides(table, with_event_time(feed_rides(read_table(spark, tables_dir, FEED))), "feed")
    return table.read()


# --- the fare model, day by day -----------------------------------------------------

def daily_sums_at(spark: SparkSession, location: str) -> StoredParts:
    """What each day's rides add to the fare fit, a row a day in one part for each month."""
    return StoredParts(spark, location, f"ride_date date, sums {L.TYPE}")


def add_days(table: StoredParts, rides: DataFrame, load: str) -> None:
    """Add new rides to the stored sums of their days, however late they arrive.

    Earlier rides are not read again. ``load`` names this set of rides: adding it again changes nothing.
    """
    if load in table.loads():
        return
    checkpoint_root(table.spark)
    rides = rides.select(F.to_date("event_time").alias("ride_date"), *M.FARE_FEATURES, M.FARE_LABEL).dropna()
    new = rides.groupBy("ride_date").agg(L.moments(*M.FARE_FEATURES, M.FARE_LABEL).alias("new")).checkpoint()
    month = F.date_format("ride_date", "yyyy-MM")
    months = [r["month"] for r in new.select(month.alias("month")).distinct().collect()]
    both = table.read(months).join(new, "ride_date", "full")
    table.replace(both.select("ride_date", L.together(F.col("sums"), F.col("new")).alias("sums")), month, load)


def daily_models(days: DataFrame) -> DataFrame:
    """Per day the line through its rides and all earlier ones, and the previous day's line tested on it.

    The stored days are one row each, so they are put in order by one task.
    """
    order = Window.orderBy("ride_date")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("sums.n").over(upto)
    days = days.select("ride_date", "sums", n.alias("n"), *((F.sum(F.col(f"sums.{c}") * F.col("sums.n")).over(upto) / n).alias(c) for c in ("mean_x", "mean_y")))
    before = {c: F.lag(c).over(order) for c in ("n", "mean_x", "mean_y")}
    days = days.withColumns({f"old_{c}": column for c, column in before.items()})
    dx, dy = (F.col(f"sums.{c}") - F.col(f"old_{c}") for c in ("mean_x", "mean_y"))
    across = F.col("sums.n") * F.col("old_n") / F.col("n")
    added = {"xx": dx * dx, "xy": dx * dy, "yy": dy * dy}
    fit = F.struct("n", "mean_x", "mean_y", *(F.sum(F.col(f"sums.{c}") + F.coalesce(d * across, F.lit(0.0))).over(upto).alias(c) for c, d in added.items()),
                   F.min("sums.min_x").over(upto).alias("min_x"), F.max("sums.max_x").over(upto).alias("max_x"))
    lines = days.select("ride_date", "sums", fit.alias("fit"))
    lines = lines.select("ride_date", "sums", L.slope(F.col("fit")).alias("slope"), L.intercept(F.col("fit")).alias("intercept"))
    tested = L.rmse(F.col("sums"), F.lag("slope").over(order), F.lag("intercept").over(order))
    return lines.select("ride_date", F.col("sums.n").alias("num_rows"), F.array("slope").alias("coefficients"), "intercept", tested.alias("previous_rmse"))


def daily_fare_model(spark: SparkSession, tables_dir: str, sums_path: str | None = None) -> DataFrame:
    """The fare model after each day, brought up to date from that day's rides alone."""
    use_utc(spark)
    table = daily_sums_at(spark, sums_path or work_dir(spark, "daily-sums"))
    add_days(table, history_rides(read_table(spark, tables_dir, HISTORY)), "history")
    add_days(table, with_event_time(feed_rides(read_table(spark, tables_dir, FEED))), "feed")
    return daily_models(table.read())


# --- retraining ---------------------------------------------------------------------

def retrain_fare_model(history: DataFrame, feed: DataFrame, models_path: str) -> DataFrame:
    """Fit the fare model anew, test it and the stored one on the feed's newest day, and store it if it is better.

    ``models_path`` holds the stored models as a table with a row per version; a better candidate is added as the
    next version, a worse one leaves the table as it is. Rides are read once: the fit and both tests follow from
    the same sums. Returns one row on the outcome.
    """
    spark = history.sparkSession
    models = spark.read.parquet(models_path)
    stored = M.newest_model(models, M.FARE_MODEL)
    received = F.to_date("received_at")
    newest_day = feed.agg(F.max(received)).first()[0]
    lines = feed_rides(feed.withColumn("is_test", received == F.lit(newest_day)), keep=["is_test"])
    columns = [*M.FARE_FEATURES, M.FARE_LABEL, "is_test"]
    rides = cast_measures(history).withColumn("is_test", F.lit(False)).select(columns).unionByName(lines.select(columns))
    sums = rides.agg(L.moments(*M.FARE_FEATURES, M.FARE_LABEL, ~F.col("is_test")).alias("train"), L.moments(*M.FARE_FEATURES, M.FARE_LABEL, F.col("is_test")).alias("test"))
    train, test = F.col("train"), F.col("test")
    found = sums.select(
        L.slope(train).alias("slope"), L.intercept(train).alias("intercept"), train["n"].alias("training_rows"), test["n"].alias("test_rows"),
        L.rmse(test, L.slope(train), L.intercept(train)).alias("rmse"), L.rmse(test, F.lit(stored.coefficients[0]), F.lit(stored.intercept)).alias("stored_rmse")).first()
    promoted = found["rmse"] is not None and found["rmse"] < found["stored_rmse"]
    version = stored.version + promoted
    if promoted:
        M.add_version(models, models_path, M.LinearModel(M.FARE_FEATURES, (found["slope"],), found["intercept"], version=version))
    outcome = (version, promoted, [found["slope"]], *(found[c] for c in ("intercept", "training_rows", "test_rows", "rmse", "stored_rmse")))
    return spark.createDataFrame([outcome], "version int, promoted boolean, coefficients array<double>, intercept double, training_rows bigint, test_rows bigint, rmse double, stored_rmse double")


def fare_model_retraining(spark: SparkSession, tables_dir: str, models_path: str | None = None) -> DataFrame:
    """Retrain the fare model on history and feed; the stored models are copied first unless ``models_path`` holds them."""
    use_utc(spark)
    if models_path is None:
        models_path = work_dir(spark, "fare-models")
        read_table(spark, tables_dir, MODELS).write.parquet(models_path)
    return retrain_fare_model(read_table(spark, tables_dir, HISTORY), read_table(spark, tables_dir, FEED), models_path)


# --- the same results restated in DuckDB SQL over the tables, for tests ------------

_DRIVER = r"TRY_CAST(NULLIF(regexp_extract(driver_id, '^\s*([+-]?\d+)\s*$', 1), '') AS INTEGER)"

RIDE_ARCHIVE_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.FEED_PARSED},
records AS (
    SELECT trip_id, {_DRIVER} AS driver_id, distance_km, fare_amount, event_time, -1 AS batch_id, -1 AS line_id
    FROM history_parsed
    UNION ALL
    SELECT trip_id, driver_id, distance_km, fare_amount, event_time, batch_id, line_id
    FROM feed_timed WHERE trip_id IS NOT NULL)
SELECT trip_id, driver_id, distance_km, fare_amount, event_time FROM records
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY batch_id DESC, line_id DESC) = 1"""

_ALL_RIDES = f"""{P.HISTORY_PARSED}, {P.FEED_PARSED},
rides AS (
    SELECT event_time, distance_km, fare_amount FROM history_parsed
    UNION ALL SELECT event_time, distance_km, fare_amount FROM feed_timed)"""

MINUTE_FARE_TABLE_SQL = f"""
WITH {_ALL_RIDES}
SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS num_rides, count(fare_amount) AS num_fares,
       sum(fare_amount) AS fare_sum
FROM rides WHERE event_time IS NOT NULL GROUP BY 1"""

DAILY_FARE_MODEL_SQL = f"""
WITH {_ALL_RIDES},
usable AS (
    SELECT CAST(event_time AS DATE) AS ride_date, distance_km AS x, fare_amount AS y FROM rides
    WHERE event_time IS NOT NULL AND distance_km IS NOT NULL AND fare_amount IS NOT NULL),
days AS (SELECT DISTINCT ride_date FROM usable),
fits AS (
    SELECT d.ride_date, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0 END AS slope, avg(x) AS mx, avg(y) AS my
    FROM days d JOIN usable u ON u.ride_date <= d.ride_date GROUP BY d.ride_date),
lines AS (
    SELECT ride_date, slope, my - slope * mx AS intercept, lag(slope) OVER (ORDER BY ride_date) AS old_slope,
           lag(my - slope * mx) OVER (ORDER BY ride_date) AS old_intercept
    FROM fits)
SELECT ride_date, count(*) AS num_rows, [any_value(slope)] AS coefficients, any_value(intercept) AS intercept,
       sqrt(avg((y - old_intercept - old_slope * x) ** 2)) AS previous_rmse
FROM lines JOIN usable USING (ride_date) GROUP BY ride_date"""

FARE_MODEL_RETRAINING_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.FEED_PARSED},
{P.newest_model('fare_by_distance', 'stored')},
lines AS (
    SELECT distance_km AS x, fare_amount AS y,
           CAST(received_at AS DATE) = (SELECT max(CAST(received_at AS DATE)) FROM ride_feed) AS is_test
    FROM feed_parsed JOIN ride_feed USING (line_id)),
rides AS (
    SELECT x, y, is_test FROM lines WHERE x IS NOT NULL AND y IS NOT NULL
    UNION ALL SELECT distance_km, fare_amount, FALSE FROM history_parsed WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL),
fit AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS b, count(*) AS n FROM rides WHERE NOT is_test),
tested AS (
    SELECT count(*) AS n, sqrt(avg((y - fit.b - fit.slope * x) ** 2)) AS rmse,
           sqrt(avg((y - stored.intercept - stored.coefficients[1] * x) ** 2)) AS stored_rmse
    FROM rides, fit, stored WHERE is_test),
newest AS (SELECT max(version) AS version FROM fare_models WHERE model_name = 'fare_by_distance')
SELECT CAST(newest.version + CAST(coalesce(rmse < stored_rmse, FALSE) AS INTEGER) AS INTEGER) AS version,
       coalesce(rmse < stored_rmse, FALSE) AS promoted, [fit.slope] AS coefficients, fit.b AS intercept,
       fit.n AS training_rows, tested.n AS test_rows, rmse, stored_rmse
FROM fit, tested, newest"""
