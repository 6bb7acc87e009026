"""Shared DuckDB SQL pieces that restate the parsing rules as plain SQL.

The jobs' SQL restatements (the ``*_SQL`` constants beside each job) are
written over views named after the tables (ride_history, ride_feed,
fare_models); tests run them with DuckDB and compare with the Spark jobs.
"""

DECIMAL_RE = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
TIME_RE = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)\s*$"


def decimal(column: str) -> str:
    value = f"TRY_CAST(NULLIF(regexp_extract({column}, '{DECIMAL_RE}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def event_time(column: str) -> str:
    return (f"(CASE WHEN regexp_matches({column}, '{TIME_RE}') THEN "
            f"TRY_CAST(regexp_replace({column}, '{TIME_RE}', '\\1 \\2') AS TIMESTAMP) END)")


def _json_field(kind: str, name: str) -> str:
    path = f"'$.{name}'"
    guard = "json_valid(value) AND json_type(value) = 'OBJECT'"
    if kind == "string":
        return (f"(CASE WHEN {guard} AND json_type(value, {path}) = 'VARCHAR' "
                f"THEN json_extract_string(value, {path}) END)")
    if kind == "int":
        return (f"(CASE WHEN {guard} AND json_type(value, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(value, {path}) AS INTEGER) END)")
    return (f"(CASE WHEN {guard} AND json_type(value, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(value, {path}) AS DOUBLE) END)")


# History rows with parsed measures and event time, text columns kept as *_text.
HISTORY_PARSED = f"""history_parsed AS (
    SELECT trip_id, driver_id, distance_km AS distance_text, fare_amount AS fare_text,
           timestamp AS timestamp_text,
           {decimal('distance_km')} AS distance_km,
           {decimal('fare_amount')} AS fare_amount,
           {event_time('timestamp')} AS event_time
    FROM ride_history)"""

# Feed lines decoded as JSON rides.
FEED_PARSED = f"""feed_parsed AS (
    SELECT line_id, batch_id, value,
           {_json_field('string', 'trip_id')} AS trip_id,
           {_json_field('int', 'driver_id')} AS driver_id,
           {_json_field('double', 'distance_km')} AS distance_km,
           {_json_field('double', 'fare_amount')} AS fare_amount,
           {_json_field('string', 'timestamp')} AS timestamp
    FROM ride_feed),
feed_timed AS (
    SELECT *, {event_time('timestamp')} AS event_time FROM feed_parsed)"""

# Least-squares line of fare on distance fitted on history.
FARE_FIT = """fare_fit AS (
    SELECT regr_slope(fare_amount, distance_km) AS slope,
           regr_intercept(fare_amount, distance_km) AS intercept,
           regr_count(fare_amount, distance_km) AS n
    FROM history_parsed)"""

# History's tumbling 5-minute windows.
HISTORY_TUMBLING = """history_tumbling AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           avg(fare_amount) AS avg_fare
    FROM history_parsed WHERE event_time IS NOT NULL GROUP BY 1)"""

# Least squares of avg_fare on hour and minute of the window start, closed form.
TREND_FIT = """trend_rows AS (
    SELECT CAST(hour(window_start) AS DOUBLE) AS h, CAST(minute(window_start) AS DOUBLE) AS m,
           avg_fare AS y
    FROM history_tumbling WHERE avg_fare IS NOT NULL),
trend_moments AS (
    SELECT var_pop(h) AS hh, var_pop(m) AS mm, covar_pop(h, m) AS hm,
           covar_pop(h, y) AS hy, covar_pop(m, y) AS my,
           avg(h) AS ah, avg(m) AS am, avg(y) AS ay, count(*) AS n
    FROM trend_rows),
trend_fit AS (
    SELECT (hy * mm - my * hm) / (hh * mm - hm * hm) AS wh,
           (my * hh - hy * hm) / (hh * mm - hm * hm) AS wm,
           ay - (hy * mm - my * hm) / (hh * mm - hm * hm) * ah
              - (my * hh - hy * hm) / (hh * mm - hm * hm) * am AS b,
           n
    FROM trend_moments)"""


def newest_model(name: str, alias: str) -> str:
    return f"""{alias} AS (
    SELECT coefficients, intercept FROM fare_models WHERE model_name = '{name}'
    ORDER BY version DESC LIMIT 1)"""


# The live engine's rules per feed batch: watermark after each batch and the
# cut-off for late rows (the watermark two batches back).
FEED_MARKS = """feed_batches AS (
    SELECT batch_id, max(event_time) AS batch_max FROM feed_timed GROUP BY batch_id),
feed_marks AS (
    SELECT batch_id,
           max(batch_max) OVER (ORDER BY batch_id ROWS UNBOUNDED PRECEDING)
             - INTERVAL 1 MINUTE AS watermark
    FROM feed_batches),
feed_cutoffs AS (
    SELECT batch_id, watermark, lag(watermark, 2) OVER (ORDER BY batch_id) AS cutoff
    FROM feed_marks),
final_mark AS (
    SELECT watermark AS final_watermark FROM feed_marks ORDER BY batch_id DESC LIMIT 1)"""
