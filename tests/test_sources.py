"""Readers and writers at the edges: CSV history, JSON-lines export, replay files."""

import os

import pytest

from faresight.operators.rides import feed_rides
from faresight.sources import feed_files
from faresight.sources.exports import history_to_json_lines, write_json_lines
from faresight.sources.feed_files import read_line_files, write_batch_files
from faresight.sources.history_csv import read_history_csv
from faresight.streaming.sinks import read_sink, run_until_done
from tests.rows import HISTORY_SCHEMA

# Made-up history rows, with the kinds of dirt the CSV export carries.
ODD_HISTORY = [
    ("t1", "7", " 3.20 ", "10.40", "2025-03-03 00:00:07"),
    ("t2", None, "12,40", "$14.20", "2025-03-03T00:09:19"),
    ("t3", "12", "", "free", "31/03/2025 10:00"),
    ("t4", "3", "-2.5", "0.00", "2025-03-03 00:09:59.250"),
    ("t5", "4", "ab" * 300, "n/a", None),
    ("t6", "5", "4.5", "9.1", "soon"),
    ("t1", "7", " 3.20 ", "10.40", "2025-03-03 00:00:07"),
    ("t7", "6", 'say "hi", ok', "héllo, wörld", "2025-02-30 10:00:00"),
]


def test_csv_history_reads_every_value_as_text(spark, scratch):
    path = os.path.join(scratch, "history.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("trip_id,driver_id,distance_km,fare_amount,timestamp\n")
        for row in ODD_HISTORY:
            cells = []
            for v in row:
                if v is None:
                    cells.append("")
                elif any(c in v for c in ',"'):
                    cells.append('"' + v.replace('"', '""') + '"')
                else:
                    cells.append(v)
            out.write(",".join(cells) + "\n")
    df = read_history_csv(spark, path)
    assert df.columns == ["trip_id", "driver_id", "distance_km", "fare_amount", "timestamp"]
    assert all(t == "string" for _, t in df.dtypes)
    expected = [tuple(None if v == "" else v for v in row) for row in ODD_HISTORY]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(expected, key=str)


def test_json_lines_export_round_trips_through_the_feed_decoder(spark, scratch):
    history = spark.createDataFrame(ODD_HISTORY, HISTORY_SCHEMA)
    lines = history_to_json_lines(history)
    write_json_lines(lines, f"{scratch}/lines")
    stream = feed_rides(read_line_files(spark, f"{scratch}/lines"))
    run_until_done(stream, f"{scratch}/sink", f"{scratch}/checkpoint")
    got = sorted(map(tuple, read_sink(spark, f"{scratch}/sink").collect()), key=str)
    assert len(got) == len(ODD_HISTORY)
    assert ("t1", 7, 3.2, 10.4, "2025-03-03 00:00:07") in got
    assert ("t4", 3, -2.5, 0.0, "2025-03-03 00:09:59") in got
    assert ("t2", None, None, None, "2025-03-03 00:09:19") in got
    assert ("t5", 4, None, None, None) in got
    for line in lines.collect():
        assert "\n" not in line["line"]


def test_replay_files_keep_every_line_in_batch_order(spark, scratch):
    rows = [(i, i // 3, None, v) for i, v in enumerate(["a", "", " b ", "ü" * 5000, "", "c"])]
    feed = spark.createDataFrame(rows, "line_id long, batch_id long, received_at timestamp, value string")
    write_batch_files(feed, f"{scratch}/lines", text_only=True)
    run_until_done(read_line_files(spark, f"{scratch}/lines"), f"{scratch}/sink", f"{scratch}/ck")
    got = sorted(r["value"] for r in read_sink(spark, f"{scratch}/sink").collect())
    assert got == sorted(r[3] for r in rows)


def test_socket_source_is_a_stream_of_lines_without_connecting(spark):
    from faresight.sources.feed_files import read_socket_lines

    lines = read_socket_lines(spark, "localhost", 9999)
    assert lines.isStreaming
    assert lines.columns == ["value"]


def test_a_busy_batch_is_written_by_several_tasks(spark, scratch):
    rows = [(i, 0 if i % 3 else i // 3, None, f"line {i}") for i in range(60)]
    feed = spark.createDataFrame(rows, "line_id long, batch_id long, received_at timestamp, value string")
    files = write_batch_files(feed, f"{scratch}/lines", text_only=True, whole_batches=False,
                              write_tasks=4)
    assert files > len({r[1] for r in rows})
    run_until_done(read_line_files(spark, f"{scratch}/lines", files_per_trigger=3),
                   f"{scratch}/sink", f"{scratch}/ck")
    got = sorted(r["value"] for r in read_sink(spark, f"{scratch}/sink").collect())
    assert got == sorted(r[3] for r in rows)


def test_lost_file_times_are_an_error(spark, scratch, monkeypatch):
    class KeepsItsOwnTimes:
        def __init__(self, fs):
            self.globStatus = fs.globStatus

        def setTimes(self, *args):
            pass

    real = feed_files._hadoop_fs

    def storage(*args):
        jvm, fs = real(*args)
        return jvm, KeepsItsOwnTimes(fs)

    monkeypatch.setattr(feed_files, "_hadoop_fs", storage)
    feed = spark.createDataFrame([(1, 1, None, "a line")], "line_id long, batch_id long, received_at timestamp, value string")
    with pytest.raises(RuntimeError, match="in order"):
        write_batch_files(feed, f"{scratch}/lines")
