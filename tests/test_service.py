"""The live service and its alerts: restarts, repeated deliveries and failures."""

import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from faresight.operators import models as M
from faresight.plans.service import run_live_service
from faresight.sources.feed_files import read_batch_files, read_line_files, write_batch_files
from faresight.streaming.alerts import fare_alerts
from faresight.streaming.sinks import read_sink, run_until_done, start_append, watch
from tests.rows import at, feed_frame, ride_line

MODEL = M.LinearModel(("distance_km",), (2.0,), 0.0)


def test_one_alert_for_each_trip_also_after_a_restart_and_a_second_delivery(spark, scratch):
    # Made-up rides of 2.5 km, for which 5.0 is expected; a fare above 15.0 is an alert.
    batches = [[ride_line("a", at("08:00:00"), 5.0), ride_line("b", at("08:00:01"), 40.0), ride_line("b", at("08:00:02"), 50.0)],
               [ride_line("a", at("08:01:00"), 41.0), '{"distance_km": 1, "fare_amount": 90}', '{"fare_amount": 900}']]
    more = [[], [], [*batches[0], *batches[1], ride_line("c", at("08:02:00"), 43.0)]]
    feed = feed_frame(spark, batches)
    later = feed_frame(spark, more).withColumn("line_id", F.col("line_id") + 100)

    def run():
        alerts = fare_alerts(read_batch_files(spark, f"{scratch}/feed", 1), MODEL, 10.0)
        run_until_done(alerts, f"{scratch}/sink", f"{scratch}/checkpoint")
        return sorted((r["line_id"], r["trip_id"], r["driver_id"], r["fare_amount"]) for r in read_sink(spark, f"{scratch}/sink").collect())

    write_batch_files(feed.where("batch_id = 0"), f"{scratch}/feed")
    assert run() == [(2, "b", 7, 40.0)]
    write_batch_files(feed.where("batch_id = 1"), f"{scratch}/feed", append=True)
    once = [(2, "b", 7, 40.0), (4, "a", 7, 41.0), (5, None, None, 90.0)]
    assert run() == once and run() == once
    write_batch_files(later, f"{scratch}/feed", append=True)
    assert run() == [*once, (105, None, None, 90.0), (107, "c", 7, 43.0)]


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.writelines(line + "\n" for line in lines)


@pytest.fixture()
def service(spark, scratch):
    with open(f"{scratch}/rides.csv", "w") as f:
        f.write("trip_id,driver_id,distance_km,fare_amount,timestamp\n")
        f.writelines(f"t{k},1,{k},{2 * k + 1},2023-12-31 {k:02d}:00:00\n" for k in range(1, 9))

    def run(out=f"{scratch}/out"):
        lines = read_line_files(spark, f"{scratch}/feed", 1)
        report = run_live_service(spark, f"{scratch}/rides.csv", lines, f"{scratch}/models", out, f"{scratch}/checkpoint-{bool(out)}", until_end=True)
        return {r["job"]: r for r in report.collect()}

    return run


def test_service_trains_once_and_goes_on_where_it_stopped(spark, scratch, service):
    write_lines(f"{scratch}/feed", "1.txt", [ride_line("a", at("08:00:30"), 5.0), "junk", ride_line("b", at("08:20:00"), 6.0)])
    first = service()
    assert first["fare"]["coefficients"] == pytest.approx([2.0]) and first["fare"]["intercept"] == pytest.approx(1.0)
    assert first["fare"]["rows_written"] == 2 and first["trend"]["rows_written"] == 5
    assert spark.read.parquet(f"{scratch}/out/training").count() == 2
    write_lines(f"{scratch}/feed", "2.txt", [ride_line("c", at("08:40:00"), 5.0)])
    second = service()
    assert second["fare"]["rows_written"] == 3 and second["trend"]["rows_written"] == 10
    assert spark.read.parquet(f"{scratch}/out/training").count() == 2  # nothing was trained again
    assert [json.loads(r["value"]) if r["value"] != "junk" else "junk" for r in read_sink(spark, f"{scratch}/out/unscorable").collect()] == ["junk"]


def test_service_can_write_to_the_console(scratch, service):
    write_lines(f"{scratch}/feed", "1.txt", [ride_line("a", at("08:00:30"), 5.0)])
    assert service(out=None)["fare"]["rows_written"] is None


def test_a_failing_stream_stops_the_other_and_is_reported(spark, scratch):
    write_lines(f"{scratch}/feed", "1.txt", ["x"])
    endless = spark.readStream.format("rate").load()
    failing = read_line_files(spark, f"{scratch}/feed").select(F.raise_error(F.lit("made-up failure")).cast("string").alias("value"))
    good = start_append(endless, f"{scratch}/good", f"{scratch}/good-checkpoint")
    bad = start_append(failing, f"{scratch}/bad", f"{scratch}/bad-checkpoint")
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        watch([good, bad], 0.2)
    assert not good.isActive and not bad.isActive
