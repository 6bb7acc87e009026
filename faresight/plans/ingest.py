"""Reading the inputs: typed history, decoded feed lines, quarantines and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.operators.models import newest_versions
from faresight.plans import sql_parts as P
from faresight.operators.quality import invalid_history, repeated_lines, unscorable_lines
from faresight.operators.rides import cast_measures, decode_feed, feed_rides, with_event_time
from faresight.session import use_utc, work_dir
from faresight.sources.exports import history_to_json_lines, write_json_lines
from faresight.sources.tables import FEED, HISTORY, MODELS, read_table


def cast_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with distance and fare as doubles (unreadable text -> NULL)."""
    history = read_table(spark, tables_dir, HISTORY)
    return cast_measures(history).select("trip_id", "driver_id", "distance_km", "fare_amount",
                                         "timestamp")


def parse_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's event time parsed from its text, the text kept."""
    use_utc(spark)
    history = read_table(spark, tables_dir, HISTORY).select("trip_id", "timestamp")
    return with_event_time(history)


def history_invalid_rows(spark: SparkSession, tables_dir: str, out_path: str | None = None
                         ) -> DataFrame:
    """History rows that cannot train the fare model, written apart and read back."""
    path = out_path or f"{work_dir(spark, 'history-invalid')}/rows"
    invalid_history(read_table(spark, tables_dir, HISTORY)).write.parquet(path)
    return spark.read.parquet(path)


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line decoded into one nested ride record."""
    return decode_feed(read_table(spark, tables_dir, FEED), keep=["line_id"])


def flatten_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed line's ride fields as columns, the raw text dropped."""
    return feed_rides(read_table(spark, tables_dir, FEED), keep=["line_id", "batch_id"])


def unscorable_feed_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None
                          ) -> DataFrame:
    """Feed lines that fare scoring cannot score, written for inspection and read back."""
    path = out_path or f"{work_dir(spark, 'feed-quarantine')}/lines"
    unscorable_lines(read_table(spark, tables_dir, FEED)).write.parquet(path)
    return spark.read.parquet(path)


def json_lines_export(spark: SparkSession, tables_dir: str, out_path: str | None = None
                      ) -> DataFrame:
    """History in the feed's JSON-lines format; the lines are also written as text files."""
    use_utc(spark)
    lines = history_to_json_lines(read_table(spark, tables_dir, HISTORY))
    write_json_lines(lines, out_path or f"{work_dir(spark, 'history-export')}/lines")
    return lines


def model_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest stored version of each model, ready for serving."""
    newest = newest_versions(read_table(spark, tables_dir, MODELS))
    return newest.select("model_name", "version", "feature_names", "label_name",
                         "coefficients", "intercept")


def feed_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines delivered more than once: each later delivery with the first one."""
    return repeated_lines(read_table(spark, tables_dir, FEED))


# --- the same results restated in DuckDB SQL over the tables, for tests ------------

CAST_MEASURES_SQL = f"""
WITH {P.HISTORY_PARSED}
SELECT trip_id, driver_id, distance_km, fare_amount, timestamp_text AS timestamp
FROM history_parsed"""

PARSE_EVENT_TIME_SQL = f"""
WITH {P.HISTORY_PARSED}
SELECT trip_id, timestamp_text AS timestamp, event_time FROM history_parsed"""

HISTORY_INVALID_ROWS_SQL = f"""
WITH {P.HISTORY_PARSED}
SELECT trip_id, driver_id, distance_text AS distance_km, fare_text AS fare_amount,
       timestamp_text AS timestamp,
       CASE WHEN distance_km IS NULL THEN 'bad_distance' ELSE 'bad_fare' END AS reason
FROM history_parsed WHERE distance_km IS NULL OR fare_amount IS NULL"""

FLATTEN_PAYLOAD_SQL = f"""
WITH {P.FEED_PARSED}
SELECT line_id, batch_id, trip_id, driver_id, distance_km, fare_amount, timestamp
FROM feed_parsed"""

UNSCORABLE_FEED_LINES_SQL = f"""
WITH {P.FEED_PARSED}
SELECT line_id, batch_id, value,
       CASE WHEN trip_id IS NULL AND driver_id IS NULL AND distance_km IS NULL
                 AND fare_amount IS NULL AND timestamp IS NULL
            THEN 'unreadable' ELSE 'no_distance' END AS reason
FROM feed_parsed WHERE distance_km IS NULL"""

MODEL_LOAD_SQL = """
SELECT model_name, version, feature_names, label_name, coefficients, intercept
FROM fare_models
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1"""

JSON_DECODE_SQL = f"""
WITH {P.FEED_PARSED}
SELECT line_id, struct_pack(trip_id := trip_id, driver_id := driver_id, distance_km := distance_km,
                            fare_amount := fare_amount, timestamp := timestamp) AS ride
FROM feed_parsed"""

FEED_DUPLICATE_LINES_SQL = f"""
WITH {P.FEED_PARSED},
deliveries AS (
    SELECT line_id, batch_id, trip_id, first_value(line_id) OVER same AS first_line_id,
           first_value(batch_id) OVER same AS first_batch_id, row_number() OVER same AS k
    FROM feed_parsed WINDOW same AS (PARTITION BY value ORDER BY batch_id, line_id))
SELECT line_id, batch_id, first_line_id, first_batch_id, trip_id FROM deliveries WHERE k > 1"""
