"""The live jobs on Structured Streaming, driven one micro-batch per feed batch."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from faresight.operators.models import LinearModel
from faresight.sources.feed_files import read_batch_files, write_batch_files
from faresight.streaming import live
from faresight.streaming.sinks import read_sink, run_until_done
from tests.rows import (
    DAY,
    LATE_DATA_BATCHES,
    LATE_DATA_EXPECTED,
    at,
    feed_frame,
    ride_line,
)


def _minutes(ts):
    return int((ts - DAY).total_seconds() // 60)


def _window_means(rows):
    return {_minutes(r["window_end"]): r["avg_fare"] for r in rows}


def _run_windows(spark, archive, scratch, tag="run"):
    stream = live.windowed_fares(read_batch_files(spark, archive, files_per_trigger=1))
    run_until_done(stream, f"{scratch}/sink", f"{scratch}/checkpoint")
    return read_sink(spark, f"{scratch}/sink").collect()


def test_live_windows_drop_late_rides_and_emit_closed_windows(spark, scratch):
    feed = feed_frame(spark, LATE_DATA_BATCHES)
    write_batch_files(feed, f"{scratch}/archive")
    rows = _run_windows(spark, f"{scratch}/archive", scratch)
    assert _window_means(rows) == LATE_DATA_EXPECTED


def test_restart_from_checkpoint_emits_each_window_once(spark, scratch):
    feed = feed_frame(spark, LATE_DATA_BATCHES)
    archive = f"{scratch}/archive"
    write_batch_files(feed.where(F.col("batch_id") <= 2), archive)
    first = _run_windows(spark, archive, scratch)
    assert sorted(_window_means(first)) == [1, 2, 3, 4, 5]
    write_batch_files(feed.where(F.col("batch_id") > 2), archive, append=True)
    rows = _run_windows(spark, archive, scratch)
    assert len(rows) == len(LATE_DATA_EXPECTED)
    assert _window_means(rows) == LATE_DATA_EXPECTED


# Each line is a made-up ride with one change (the dirty-feed cases).
DIRTY = [
    ride_line("ok", at("00:00:30"), 9.0),
    '{"trip_id": "tip", "driver_id": 7, "distance_km": 2.5, "fare_amount": 9.0, "timestamp": "2024-01-01 00:00:30", "tip": 1}',
    '{"trip_id": "nofare", "driver_id": 7, "distance_km": 2.5, "timestamp": "2024-01-01 00:00:30"}',
    '{"trip_id": "baddriver", "driver_id": "x", "distance_km": 2.5, "fare_amount": 9.0, "timestamp": "2024-01-01 00:00:30"}',
    '{"trip_id": "soon", "driver_id": 7, "distance_km": 2.5, "fare_amount": 9.0, "timestamp": "soon"}',
    '{"trip_id": "nodist", "driver_id": 7, "fare_amount": 9.0, "timestamp": "2024-01-01 00:00:30"}',
    '{"trip_id": "strdist", "driver_id": 7, "distance_km": "2.5", "fare_amount": 9.0, "timestamp": "2024-01-01 00:00:30"}',
    "oops",
    "",
]

MODEL = LinearModel(("distance_km",), (2.0,), 1.0)


def test_fare_scoring_stream_sets_aside_lines_without_distance(spark, scratch):
    write_batch_files(feed_frame(spark, [DIRTY]), f"{scratch}/archive")
    stream = live.score_fare_lines(read_batch_files(spark, f"{scratch}/archive"), MODEL,
                                   handle_invalid="skip")
    run_until_done(stream, f"{scratch}/sink", f"{scratch}/checkpoint")
    rows = {r["trip_id"]: r for r in read_sink(spark, f"{scratch}/sink").collect()}
    assert sorted(rows) == ["baddriver", "nofare", "ok", "soon", "tip"]
    assert rows["ok"]["predicted_fare"] == pytest.approx(6.0)
    assert rows["ok"]["deviation"] == pytest.approx(3.0)
    assert rows["nofare"]["deviation"] is None
    assert rows["baddriver"]["driver_id"] is None


def test_strict_fare_scoring_fails_on_first_bad_batch_and_keeps_earlier_ones(spark, scratch):
    batches = [[DIRTY[0]], [DIRTY[1]], [DIRTY[5], DIRTY[0]], [DIRTY[0]]]
    write_batch_files(feed_frame(spark, batches), f"{scratch}/archive")
    stream = live.score_fare_lines(read_batch_files(spark, f"{scratch}/archive"), MODEL,
                                   handle_invalid="error")
    with pytest.raises(StreamingQueryException):
        run_until_done(stream, f"{scratch}/sink", f"{scratch}/checkpoint")
    rows = read_sink(spark, f"{scratch}/sink", schema=stream.schema).collect()
    assert sorted(r["trip_id"] for r in rows) == ["ok", "tip"]


def test_trend_app_trains_once_and_scores_closed_windows(spark, scratch):
    from faresight.plans.live import run_trend_app
    from tests.rows import HISTORY_SCHEMA

    # Made-up history whose window means lie on avg = 10 + 2*hour + 0.5*minute.
    history = spark.createDataFrame(
        [("a", "1", "1", "11", "2024-01-01 01:00:00"), ("b", "1", "1", "13", "2024-01-01 01:04:59"),
         ("c", "1", "1", "14.5", "2024-01-01 01:05:00"), ("d", "1", "1", "14", "2024-01-01 02:00:30"),
         ("e", "1", "1", "19", "2024-01-01 02:12:00")], HISTORY_SCHEMA)
    write_batch_files(feed_frame(spark, LATE_DATA_BATCHES), f"{scratch}/archive")
    lines = read_batch_files(spark, f"{scratch}/archive")
    query, fitted = run_trend_app(spark, history, lines, f"{scratch}/model", f"{scratch}/sink",
                                  f"{scratch}/checkpoint", available_now=True)
    query.awaitTermination()
    assert fitted is not None and fitted.model.intercept == pytest.approx(10.0)
    rows = read_sink(spark, f"{scratch}/sink").collect()
    assert _window_means(rows) == LATE_DATA_EXPECTED
    for r in rows:
        start = r["window_start"]
        assert r["predicted_next_avg_fare"] == pytest.approx(10 + 2 * start.hour + 0.5 * start.minute)
    again, refit = run_trend_app(spark, history, lines, f"{scratch}/model", f"{scratch}/sink2",
                                 f"{scratch}/checkpoint2", available_now=True)
    again.awaitTermination()
    assert refit is None


def test_strict_fare_scoring_raises_other_failures(spark, monkeypatch):
    from pyspark.sql import functions as F

    from faresight.plans import live as plans
    from tests.conftest import data_dir

    scored = live.score_fare_lines
    broken = F.when(F.lit(True), F.raise_error(F.lit("disk lost"))).otherwise(F.lit(0.0))
    monkeypatch.setattr(plans.live, "score_fare_lines", lambda *a, **k: scored(*a, **k | {"handle_invalid": "skip"}).withColumn("deviation", broken))
    with pytest.raises(StreamingQueryException, match="disk lost"):
        plans.stream_fare_scoring_strict(spark, data_dir("sf0.001"))
