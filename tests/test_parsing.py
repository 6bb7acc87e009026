"""Tolerant parsing of history text and feed JSON, including odd values."""

import datetime as dt

from faresight.functions.parsing import decode_ride, parse_decimal, parse_event_time, parse_integer


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_decimals(spark):
    values = [" 12.50 ", "-3", ".5", "5.", "1e3", "12,40", "$14.20", "7.5km", "free", "—", "",
              None, "NaN", "Infinity", "1e999", "1.2.3", "0x10", "1.5d"]
    assert _one_col(spark, values, parse_decimal) == [
        12.5, -3.0, 0.5, 5.0, 1000.0] + [None] * 13


def test_integers(spark):
    assert _one_col(spark, [" 7 ", "D-17", "7.0", "99999999999", None], parse_integer) == \
        [7, None, None, None, None]


def test_event_times(spark):
    values = ["2025-03-03 10:00:00", " 2025-03-03T10:00:00 ", "2025-03-03 10:00:00.250",
              "2025-02-30 10:00:00", "2025-04-31 25:61:00", "31/03/2025 10:00", "soon", "",
              None, "2025-03-03 10:00:00.1234567"]
    got = _one_col(spark, values, parse_event_time)
    base = dt.datetime(2025, 3, 3, 10)
    assert got == [base, base, base + dt.timedelta(milliseconds=250)] + [None] * 7


def test_decode_ride_is_permissive_field_by_field(spark):
    # Made-up feed lines: good, dirty and junk.
    lines = ['{"trip_id": "a", "driver_id": 7, "distance_km": 2, "fare_amount": 9.5, "timestamp": "t"}',
             '{"timestamp": "t", "fare_amount": null, "trip_id": "b", "surge": 1.2, "note": "\\u00e9"}',
             '{"driver_id": "D-17", "distance_km": "3.65"}',
             '', 'null', 'ping', '{"trip_id": "', '}{', '<html><body>502</body></html>']
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    rows = df.select(decode_ride("value").alias("r")).select("r.*").collect()
    assert tuple(rows[0]) == ("a", 7, 2.0, 9.5, "t")
    assert tuple(rows[1]) == ("b", None, None, None, "t")
    assert tuple(rows[2]) == (None, None, None, None, None)
    for row in rows[3:]:
        assert tuple(row) == (None, None, None, None, None)
    assert df.select(decode_ride("value").isNull().alias("n")).where("n").count() == 0


def test_decode_ride_takes_only_values_of_the_right_json_type(spark):
    # Made-up feed lines with mistyped values or broken JSON.
    good = ', "driver_id": 7, "fare_amount": 9.5}'
    lines = ['{"distance_km": "NaN"' + good, '{"distance_km": "Infinity"' + good, '{"distance_km": 1e999' + good,
             '{"trip_id": 5' + good, '{"trip_id": {"a": "b"}' + good]
    broken = ["{'driver_id': 7}", '{"driver_id": 7} and more']
    df = spark.createDataFrame([(k, v) for k, v in enumerate(lines + broken)], "k int, value string")
    rows = df.select("k", decode_ride("value").alias("r")).orderBy("k").select("r.*").collect()
    assert [tuple(r) for r in rows] == [(None, 7, None, 9.5, None)] * 5 + [(None,) * 5] * 2


def test_decode_ride_reads_an_object_with_white_space_around_it_and_nothing_else(spark):
    # Made-up feed lines with something before or after the object.
    ride = '{"trip_id": "a", "distance_km": 2.5}'
    good = [ride, ride + "\t", ride + "\r\n", " " + ride + " "]
    bad = [ride + " x}", ride + ride, ride + "," + ride, ride + "]", ride + "],[", "[" + ride + "]", ride[:-1], "," + ride, ride + ","]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(good + bad)], "k int, value string")
    rows = df.select("k", decode_ride("value").alias("r")).orderBy("k").select("r.trip_id", "r.distance_km").collect()
    assert [tuple(r) for r in rows] == [("a", 2.5)] * len(good) + [(None, None)] * len(bad)
