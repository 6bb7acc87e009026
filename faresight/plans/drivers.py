"""Drivers' working hours, from ride history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.parsing import parse_integer
from faresight.operators.rides import history_rides
from faresight.plans import sql_parts as P
from faresight.session import use_utc, work_dir
from faresight.sources.tables import HISTORY, read_table

# A ride up to 8 hours after the driver's previous one still belongs to the same shift.
BREAK = "8 hours 1 microsecond"


def shifts(rides: DataFrame) -> DataFrame:
    """Per driver and shift: its first and last ride, their number, and total distance and fare (NULL if none is readable).

    ``rides`` has a numeric driver_id and an event_time in every row. Sessions are merged by Spark.
    """
    return (rides.groupBy("driver_id", F.session_window("event_time", BREAK).alias("shift"))
            .agg(F.min("event_time").alias("shift_start"), F.max("event_time").alias("shift_end"), F.count(F.lit(1)).alias("num_rides"),
                 F.sum("distance_km").alias("total_km"), F.sum("fare_amount").alias("total_fare"))
            .drop("shift"))


def driver_shifts(spark: SparkSession, tables_dir: str, aside_path: str | None = None) -> DataFrame:
    """Each driver's shifts with their totals; rides without a readable driver or time are written to ``aside_path``."""
    use_utc(spark)
    history = read_table(spark, tables_dir, HISTORY).dropDuplicates(["trip_id"])  # a repeated trip is a copy of the same ride
    rides = history_rides(history).withColumn("driver", parse_integer("driver_id"))
    placed = F.col("driver").isNotNull() & F.col("event_time").isNotNull()
    rides.where(~placed).select(history.columns).write.mode("append").parquet(aside_path or work_dir(spark, "rides-without-shift"))
    return shifts(rides.where(placed).drop("driver_id").withColumnRenamed("driver", "driver_id"))


# --- the same result restated in DuckDB SQL over the tables, for tests ----------------

DRIVER_SHIFTS_SQL = f"""
WITH {P.HISTORY_PARSED},
rides AS (
    SELECT DISTINCT ON (trip_id) TRY_CAST(NULLIF(regexp_extract(driver_id, '^\\s*([+-]?\\d+)\\s*$', 1), '') AS INTEGER) AS driver_id,
           event_time, distance_km, fare_amount
    FROM history_parsed),
marked AS (
    SELECT *, CAST(coalesce(event_time - lag(event_time) OVER w > INTERVAL 8 HOUR, TRUE) AS INTEGER) AS is_new
    FROM rides WHERE driver_id IS NOT NULL AND event_time IS NOT NULL WINDOW w AS (PARTITION BY driver_id ORDER BY event_time)),
numbered AS (SELECT *, sum(is_new) OVER (PARTITION BY driver_id ORDER BY event_time) AS shift FROM marked)
SELECT driver_id, min(event_time) AS shift_start, max(event_time) AS shift_end, count(*) AS num_rides,
       sum(distance_km) AS total_km, sum(fare_amount) AS total_fare
FROM numbered GROUP BY driver_id, shift"""
