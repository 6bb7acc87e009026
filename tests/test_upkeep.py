"""Stored tables and models that are kept up to date: repeated loads, late rides, failures, promotion."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from faresight.operators import models as M
from faresight.operators import moments as L
from faresight.operators.minute_fares import add_rides, minute_means, minute_table
from faresight.operators.ride_archive import feed_records, history_records, merge_rides, ride_archive_at
from faresight.operators.rides import feed_rides, with_event_time
from faresight.operators.windows import sliding_mean, tumbling_mean
from faresight.plans.fare import fit_fare_model
from faresight.plans.upkeep import add_days, daily_models, daily_sums_at, retrain_fare_model
from faresight.sources.stored_parts import StoredParts
from tests.rows import DAY, HISTORY_SCHEMA, at, feed_frame, ride_line


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


HISTORY = [("a", "7", "2.5", "9", "2023-12-30 10:00:00"), ("a", "7", "2.5", "9", "2023-12-30 10:00:00"), ("b", " 8 ", "n/a", "11", "2023-12-31 10:00:00")]


def test_archive_keeps_the_latest_record_of_each_trip_whole(spark, scratch):
    archive = ride_archive_at(spark, f"{scratch}/rides")
    assert merge_rides(archive, history_records(spark.createDataFrame(HISTORY, HISTORY_SCHEMA)), "history") == 2
    feed = feed_frame(spark, [[ride_line("a", at("08:00:00"), 5.0), '{"trip_id": "c"}', "junk"], [ride_line("a", at("09:00:00"), 6.0), '{"trip_id": "b", "fare_amount": 3}']])
    assert merge_rides(archive, feed_records(feed), "feed") == 3
    after = rows(archive.read().select("trip_id", "distance_km", "fare_amount", "event_time"))
    assert after == [("a", 2.5, 6.0, at("09:00:00")), ("b", None, 3.0, None), ("c", None, None, None)]
    # the same lines once more, under the same name and under another, and in part: nothing changes, no part is written
    held = archive.parts()
    for records, load in ((feed, "feed"), (feed, "again"), (feed.where("batch_id = 0"), "late")):
        assert merge_rides(archive, feed_records(records), load) == 0
    assert archive.parts() == held and rows(archive.read().select("trip_id", "distance_km", "fare_amount", "event_time")) == after


def test_merging_rewrites_only_the_days_it_touches(spark, scratch):
    archive = ride_archive_at(spark, f"{scratch}/rides")
    merge_rides(archive, history_records(spark.createDataFrame(HISTORY, HISTORY_SCHEMA)), "history")
    before = archive.parts()
    merge_rides(archive, feed_records(feed_frame(spark, [[ride_line("b", at("08:00:00"), 5.0)]])), "feed")
    after = archive.parts()
    assert before["2023-12-30"] == after["2023-12-30"] and before["2023-12-31"] != after["2023-12-31"]
    assert set(after) == {"2023-12-30", "2023-12-31", "2024-01-01"}
    assert archive.read(["2023-12-31"]).count() == 0 and archive.read().count() == 2


def test_what_a_failed_load_left_behind_is_not_read(spark, scratch):
    table = StoredParts(spark, f"{scratch}/t", "k int, v string")
    table.replace(spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string"), F.lit("p"), "first")
    # made up: a load that stopped before Spark marked it as complete
    broken = spark.createDataFrame([(3, "z")], "k int, v string").withColumn("_filler", F.lit(None).cast("boolean"))
    broken.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.location}/00000002-second/part=p")
    assert rows(table.read()) == [(1, "x"), (2, "y")]
    table.replace(spark.createDataFrame([(4, "w")], "k int, v string"), F.lit("p"), "second")
    assert rows(table.read()) == [(4, "w")] and list(table.loads()) == ["first", "second"]


def made_up_rides(spark, seed, n):
    rng = random.Random(seed)
    data = [(DAY + dt.timedelta(seconds=rng.randrange(3 * 86400)), rng.choice([None, rng.uniform(1, 20)]) if k % 9 == 0 else rng.uniform(1, 20), rng.uniform(3, 60) if k % 7 else None) for k in range(n)]
    return spark.createDataFrame(data, "event_time timestamp, distance_km double, fare_amount double")


def close(left, right):
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)) for x, y in zip(a, b)), (a, b)


def test_minutes_loaded_in_parts_equal_one_load_and_give_both_window_forms(spark, scratch):
    first, second = made_up_rides(spark, 1, 300), made_up_rides(spark, 2, 200)
    parts, once = minute_table(spark, f"{scratch}/parts"), minute_table(spark, f"{scratch}/once")
    for rides, load in ((second, "second"), (first, "first"), (second, "second")):
        add_rides(parts, rides, load)
    add_rides(once, first.unionByName(second), "all")
    close(rows(parts.read()), rows(once.read()))
    every = first.unionByName(second)
    close(rows(minute_means(parts.read())), rows(sliding_mean(every)))
    close(rows(minute_means(parts.read(), slide=None)), rows(tumbling_mean(every)))


def test_daily_models_equal_full_fits_however_the_rides_arrive(spark, scratch):
    first, second = made_up_rides(spark, 3, 200), made_up_rides(spark, 4, 100)
    table = daily_sums_at(spark, f"{scratch}/sums")
    for rides, load in ((second, "second"), (first, "first"), (first, "first")):
        add_days(table, rides, load)
    found = daily_models(table.read()).orderBy("ride_date").collect()
    data = [(r["event_time"], r["distance_km"], r["fare_amount"]) for r in first.unionByName(second).dropna().collect()]
    line = None
    for row in found:
        today = [(x, y) for t, x, y in data if t.date() == row["ride_date"]]
        upto = [(x, y) for t, x, y in data if t.date() <= row["ride_date"]]
        mx, my = (sum(v) / len(upto) for v in zip(*upto))
        slope = sum((x - mx) * (y - my) for x, y in upto) / sum((x - mx) ** 2 for x, _ in upto)
        assert row["num_rows"] == len(today) and row["coefficients"][0] == pytest.approx(slope) and row["intercept"] == pytest.approx(my - slope * mx)
        expected = None if line is None else pytest.approx(math.sqrt(sum((y - line[1] - line[0] * x) ** 2 for x, y in today) / len(today)))
        assert row["previous_rmse"] == expected
        line = slope, my - slope * mx
    assert len(found) == 3


def test_sums_of_equal_distances_give_a_level_line(spark):
    flat = spark.createDataFrame([(2.0, 5.0), (2.0, 9.0), (None, 1.0)], "x double, y double").agg(L.moments("x", "y").alias("m"))
    assert tuple(flat.select(L.slope(F.col("m")), L.intercept(F.col("m")), L.rmse(F.col("m"), F.lit(0.0), F.lit(7.0))).first()) == (0.0, 7.0, 2.0)


def models_table(spark, path, slope):
    row = [(1, M.FARE_MODEL, 4, ["distance_km"], "fare_amount", [slope], 0.0, DAY)]
    spark.createDataFrame(row, "model_id long, model_name string, version int, feature_names array<string>, label_name string, coefficients array<double>, "
                               "intercept double, trained_at timestamp").write.parquet(path)


@pytest.mark.parametrize("stored_slope, better", [(9.0, True), (2.0, False)])
def test_only_a_better_model_is_promoted(spark, scratch, stored_slope, better):
    path = f"{scratch}/models"
    models_table(spark, path, stored_slope)
    history = spark.createDataFrame([(str(k), "1", str(k), str(2 * k + k % 2), "") for k in range(1, 9)], HISTORY_SCHEMA)
    today = [ride_line("x", at("08:00:00"), 2.0 * k, distance=float(k)) for k in range(1, 5)]
    feed = feed_frame(spark, [["junk"], today]).withColumn("received_at", F.expr("received_at + make_interval(0, 0, 0, batch_id)"))
    outcome = retrain_fare_model(history, feed, path).first()
    assert outcome["promoted"] is better and outcome["version"] == 4 + better
    assert (outcome["training_rows"], outcome["test_rows"]) == (8, 4)
    expected = fit_fare_model(history).model
    assert outcome["coefficients"][0] == pytest.approx(expected.coefficients[0])
    stored = spark.read.parquet(path)
    assert stored.count() == 1 + better and M.newest_model(stored, M.FARE_MODEL).version == 4 + better


def test_feed_records_have_the_types_of_the_archive(spark):
    timed = with_event_time(feed_rides(feed_frame(spark, [['{"trip_id": "a", "driver_id": "7", "timestamp": "soon"}']])))
    assert tuple(timed.select("trip_id", "driver_id", "event_time").first()) == ("a", None, None)
