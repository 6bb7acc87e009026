"""The live jobs: fare scoring and trend scoring of the ride feed.

Fare scoring is stateless, so it runs as a Structured Streaming query over the
archived feed replayed as files (any grouping of feed batches into micro-batches
gives the same rows). The window jobs keep state under a watermark. Over an
archived feed they too read many feed batches per micro-batch; what was late for
each feed batch is then told by a small table of cut-offs, one row per batch.
"""

from __future__ import annotations

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faresight.operators import models as M
from faresight.operators.quality import unscorable_lines
from faresight.operators.rides import feed_rides, with_event_time
from faresight.operators.scoring import MISSING_FEATURE
from faresight.plans import sql_parts as P
from faresight.plans.fare import fit_fare_model
from faresight.plans.trend import fit_trend_model
from faresight.session import use_utc, work_dir
from faresight.sources.exports import history_to_json_lines, write_json_lines
from faresight.sources.feed_files import read_batch_files, read_line_files, write_batch_files
from faresight.sources.tables import FEED, HISTORY, MODELS, read_table
from faresight.streaming import live, replay
from faresight.streaming.corrections import corrected_windows, late_rides
from faresight.streaming.sinks import read_sink, run_until_done, start_append, watch

log = logging.getLogger(__name__)

# Replaying an archive through a stateless job: an hour of feed batches per file
# and a day of files per micro-batch. Stateless results do not depend on where
# micro-batches split the feed; jobs whose result does use one batch per file.
REPLAY_BATCHES_PER_FILE = 60
REPLAY_FILES_PER_TRIGGER = 24

# The window jobs must find each feed batch whole in one file: fewer batches per file.
WINDOW_BATCHES_PER_FILE = 20
WINDOW_FILES_PER_TRIGGER = 72

NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


# --- applications ---------------------------------------------------------------

def run_fare_app(spark: SparkSession, history: DataFrame, lines: DataFrame, model_path: str,
                 sink_path: str | None, checkpoint: str, quarantine_path: str | None = None,
                 available_now: bool = False, keep: tuple[str, ...] = (),
                 sink_format: str = "parquet", report_path: str | None = None,
                 handle_invalid: str = "error"
                 ) -> tuple[list[StreamingQuery], M.FitResult | None]:
    """Train or reuse the fare model, then score every feed line as it arrives.

    Scored rows are appended once to ``sink_path``. A line without a usable
    distance fails the query (``handle_invalid="error"``, the default), or with
    ``"skip"`` is left out of the scores; with ``quarantine_path`` such lines are
    also written there by a second query over the same source.
    When it trains, the training report (coefficients, intercept, RMSE, R²) is
    logged and, with ``report_path``, stored as a one-row table.
    Returns the running queries and the fit (None when a stored model was used).
    """
    model, fitted = M.train_or_reuse(spark, model_path, lambda: fit_fare_model(history))
    _report(spark, fitted, report_path)
    if fitted is not None:
        model = M.load_model(model_path, spark=spark)[1]  # serve what was stored
    scored = live.score_fare_lines(lines, model, handle_invalid=handle_invalid, keep=keep)
    queries = [start_append(scored, sink_path,
                            f"{checkpoint}/scored", fmt=sink_format, available_now=available_now)]
    if quarantine_path:
        ids = tuple(c for c in ("line_id", "batch_id", *keep) if c in lines.columns)
        bad = unscorable_lines(lines, keep=tuple(dict.fromkeys(ids)))
        queries.append(start_append(bad, quarantine_path, f"{checkpoint}/quarantine",
                                    available_now=available_now))
    return queries, fitted


def run_trend_app(spark: SparkSession, history: DataFrame, lines: DataFrame, model_path: str,
                  sink_path: str | None, checkpoint: str, available_now: bool = False,
                  sink_format: str = "parquet", report_path: str | None = None,
                  cutoffs: DataFrame | None = None) -> tuple[StreamingQuery, M.FitResult | None]:
    """Train or reuse the trend model, then score each closed sliding window live.

    ``cutoffs`` serves to replay an archive, see ``live.windowed_fares``.
    """
    use_utc(spark)
    model, fitted = M.train_or_reuse(spark, model_path, lambda: fit_trend_model(history),
                                     name=M.TREND_MODEL)
    _report(spark, fitted, report_path)
    if fitted is not None:
        model = M.load_model(model_path, name=M.TREND_MODEL, spark=spark)[1]
    query = start_append(live.score_trend_lines(lines, model, cutoffs=cutoffs), sink_path, f"{checkpoint}/windows",
                         fmt=sink_format, available_now=available_now)
    return query, fitted


def _report(spark: SparkSession, fitted: M.FitResult | None, path: str | None) -> None:
    """Log a new fit's training report and add it to a report table, when a path is given."""
    if fitted is None:
        return
    log.info("trained %s: %s", fitted.model.name, fitted.report())
    if path:
        M.report_frame(spark, [fitted]).write.mode("append").parquet(path)


# --- helpers for jobs over a folder of tables -------------------------------------

def _archive_feed(spark: SparkSession, tables_dir: str, text_only: bool = False,
                 batches_per_file: int = REPLAY_BATCHES_PER_FILE,
                 whole_batches: bool = False) -> str:
    """Write the feed table as replayable files in batch order; return the folder."""
    path = f"{work_dir(spark, 'feed-archive')}/batches"
    write_batch_files(read_table(spark, tables_dir, FEED), path, text_only=text_only,
                      batches_per_file=batches_per_file, whole_batches=whole_batches)
    return path


def _stream_to_sink(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    base = work_dir(spark, name)
    run_until_done(stream, f"{base}/sink", f"{base}/checkpoint")
    return read_sink(spark, f"{base}/sink", schema=stream.schema)


def _fitted_and_stored_fare_model(spark: SparkSession, tables_dir: str) -> M.LinearModel:
    """Fit on history, store, and load back from storage (serving never reuses memory)."""
    path = f"{work_dir(spark, 'fare-model')}/model"
    M.save_model(fit_fare_model(read_table(spark, tables_dir, HISTORY)).pipeline, path)
    return M.load_model(path, spark=spark)[1]


def _fitted_and_stored_trend_model(spark: SparkSession, tables_dir: str) -> M.LinearModel:
    """Fit the trend model on history, store it, and load it back from storage."""
    path = f"{work_dir(spark, 'trend-model')}/model"
    M.save_model(fit_trend_model(read_table(spark, tables_dir, HISTORY)).pipeline, path)
    return M.load_model(path, name=M.TREND_MODEL, spark=spark)[1]


def _scored_feed_stream(spark: SparkSession, tables_dir: str, model: M.LinearModel,
                        name: str, files_per_trigger: int = REPLAY_FILES_PER_TRIGGER) -> DataFrame:
    """Score the replayed feed live; lines without a usable distance go to a quarantine."""
    lines = read_batch_files(spark, _archive_feed(spark, tables_dir), files_per_trigger)
    base = work_dir(spark, name)
    watch([
        start_append(live.score_fare_lines(lines, model, handle_invalid="skip"), f"{base}/sink",
                     f"{base}/checkpoint/scored", available_now=True),
        start_append(unscorable_lines(lines, keep=("line_id", "batch_id")), f"{base}/quarantine",
                     f"{base}/checkpoint/quarantine", available_now=True),
    ])
    return read_sink(spark, f"{base}/sink")


# --- stateless streaming jobs ---------------------------------------------------

def stream_line_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed replayed from text files, in batch order, as a stream of lines."""
    path = _archive_feed(spark, tables_dir, text_only=True)
    return _stream_to_sink(spark, read_line_files(spark, path, REPLAY_FILES_PER_TRIGGER),
                           "line-source")


def stream_append_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded feed streamed to a folder in append mode, read back."""
    lines = read_batch_files(spark, _archive_feed(spark, tables_dir), REPLAY_FILES_PER_TRIGGER)
    return _stream_to_sink(spark, feed_rides(lines, keep=["line_id", "batch_id"]), "append-sink")


def stream_fare_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rides scored live with the fare model fitted on history and loaded from storage."""
    model = _fitted_and_stored_fare_model(spark, tables_dir)
    return _scored_feed_stream(spark, tables_dir, model, "fare-scoring")


def stream_fare_scoring_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rides scored live with the newest stored fare-by-distance model."""
    model = M.newest_model(read_table(spark, tables_dir, MODELS), M.FARE_MODEL)
    return _scored_feed_stream(spark, tables_dir, model, "fare-scoring-stored")


def stream_fare_scoring_strict(spark: SparkSession, tables_dir: str,
                               first_chunk: int = 64) -> DataFrame:
    """Strict live scoring: the query fails at the first batch with an unusable distance.

    One feed batch per file and per micro-batch, so every batch before the
    failing one is committed and nothing of the failing one is. The archive is
    delivered in arrival order in growing chunks of batches (as a live feed
    would arrive), and the stream resumes from its checkpoint after each chunk
    until it fails or the feed ends. Returns the committed rows.
    """
    model = M.newest_model(read_table(spark, tables_dir, MODELS), M.FARE_MODEL)
    feed = read_table(spark, tables_dir, FEED)
    bounds = feed.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    base = work_dir(spark, "fare-scoring-strict")
    archive, sink, checkpoint = f"{base}/batches", f"{base}/sink", f"{base}/checkpoint"
    schema = None
    start, chunk = bounds["lo"], first_chunk
    while start is not None and start <= bounds["hi"]:
        arrived = feed.where((F.col("batch_id") >= start) & (F.col("batch_id") < start + chunk))
        write_batch_files(arrived, archive, append=start != bounds["lo"], batches_per_file=1)
        stream = live.score_fare_lines(read_batch_files(spark, archive, files_per_trigger=1),
                                       model, handle_invalid="error")
        schema = stream.schema
        try:
            run_until_done(stream, sink, checkpoint)
        except StreamingQueryException as exc:
            if MISSING_FEATURE not in str(exc):
                raise
            log.warning("strict fare scoring stopped: %s", str(exc).splitlines()[0])
            break
        start, chunk = start + chunk, chunk * 2
    return read_sink(spark, sink, schema=schema)


def fare_prediction_app(spark: SparkSession, tables_dir: str, model_path: str | None = None
                        ) -> DataFrame:
    """The whole fare job over the archived feed: train or reuse, then score live."""
    base = work_dir(spark, "fare-app")
    history = read_table(spark, tables_dir, HISTORY)
    lines = read_batch_files(spark, _archive_feed(spark, tables_dir), REPLAY_FILES_PER_TRIGGER)
    queries, _ = run_fare_app(spark, history, lines, model_path or f"{base}/model",
                              f"{base}/scored", f"{base}/checkpoint",
                              quarantine_path=f"{base}/quarantine", available_now=True,
                              report_path=f"{base}/report", handle_invalid="skip")
    watch(queries)
    return read_sink(spark, f"{base}/scored")


def fare_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live fare scoring stopped after part of the feed and restarted from its checkpoint."""
    base = work_dir(spark, "fare-restart")
    model = _fitted_and_stored_fare_model(spark, tables_dir)
    feed = read_table(spark, tables_dir, FEED)
    cut = feed.agg(F.percentile_approx("batch_id", 0.5).alias("cut")).first()["cut"]
    archive = f"{base}/batches"
    stream_args = (f"{base}/sink", f"{base}/checkpoint")
    # First run: only the batches up to the cut have arrived; the query stops there.
    write_batch_files(feed.where(F.col("batch_id") <= cut), archive,
                      batches_per_file=REPLAY_BATCHES_PER_FILE, whole_batches=False)
    run_until_done(live.score_fare_lines(read_batch_files(spark, archive, REPLAY_FILES_PER_TRIGGER),
                                         model, handle_invalid="skip"), *stream_args)
    # The rest arrives; a new query over the same checkpoint resumes after the cut.
    write_batch_files(feed.where(F.col("batch_id") > cut), archive, append=True,
                      batches_per_file=REPLAY_BATCHES_PER_FILE, whole_batches=False)
    run_until_done(live.score_fare_lines(read_batch_files(spark, archive, REPLAY_FILES_PER_TRIGGER),
                                         model, handle_invalid="skip"), *stream_args)
    return read_sink(spark, f"{base}/sink")


def replay_history_fare_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History exported as feed JSON lines, read back as a stream and scored."""
    use_utc(spark)
    history = read_table(spark, tables_dir, HISTORY)
    model = fit_fare_model(history).model
    path = f"{work_dir(spark, 'history-replay')}/lines"
    write_json_lines(history_to_json_lines(history), path)
    stream = live.score_fare_lines(read_line_files(spark, path, REPLAY_FILES_PER_TRIGGER), model,
                                   handle_invalid="skip")
    return _stream_to_sink(spark, stream, "history-replay-scoring")


# --- window jobs: state under a watermark, over the archived feed ------------------

def _timed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    rides = feed_rides(read_table(spark, tables_dir, FEED), keep=["line_id", "batch_id"])
    return with_event_time(rides)


def ordered_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived feed as a stream of whole batches in order."""
    path = _archive_feed(spark, tables_dir, batches_per_file=WINDOW_BATCHES_PER_FILE,
                         whole_batches=True)
    return read_batch_files(spark, path, WINDOW_FILES_PER_TRIGGER)


def replayed_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The archived feed as a stream of whole batches, and the late cut-off of each batch."""
    return ordered_feed(spark, tables_dir), replay.materialized_watermarks(_timed_feed(spark, tables_dir))


def stream_sliding_avg_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 5-minute sliding windows of the feed under a 1-minute watermark."""
    lines, cutoffs = replayed_feed(spark, tables_dir)
    return _stream_to_sink(spark, live.windowed_fares(lines, cutoffs=cutoffs), "sliding-windows")


def stream_tumbling_avg_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 5-minute tumbling windows of the feed under a 1-minute watermark."""
    lines, cutoffs = replayed_feed(spark, tables_dir)
    windows = live.windowed_fares(lines, slide=None, cutoffs=cutoffs)
    return _stream_to_sink(spark, windows, "tumbling-windows")


def stream_trend_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed sliding windows of the feed scored with the stored history trend model."""
    model = _fitted_and_stored_trend_model(spark, tables_dir)
    lines, cutoffs = replayed_feed(spark, tables_dir)
    return _stream_to_sink(spark, live.score_trend_lines(lines, model, cutoffs=cutoffs), "trend-scoring")


def stream_trend_scoring_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed sliding windows of the feed scored with the newest stored trend model."""
    model = M.newest_model(read_table(spark, tables_dir, MODELS), M.TREND_MODEL)
    lines, cutoffs = replayed_feed(spark, tables_dir)
    return _stream_to_sink(spark, live.score_trend_lines(lines, model, cutoffs=cutoffs),
                           "trend-scoring-stored")


def fare_trend_app(spark: SparkSession, tables_dir: str, model_path: str | None = None
                   ) -> DataFrame:
    """The whole trend job over the archived feed: train or reuse, then score closed windows."""
    base = work_dir(spark, "trend-app")
    lines, cutoffs = replayed_feed(spark, tables_dir)
    query, _ = run_trend_app(spark, read_table(spark, tables_dir, HISTORY), lines,
                             model_path or f"{base}/model", f"{base}/scored", f"{base}/checkpoint",
                             available_now=True, report_path=f"{base}/report", cutoffs=cutoffs)
    watch([query])
    return read_sink(spark, f"{base}/scored")


def trend_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live trend scoring stopped after part of the feed and restarted from its checkpoint."""
    model = _fitted_and_stored_trend_model(spark, tables_dir)
    cutoffs = replay.materialized_watermarks(_timed_feed(spark, tables_dir))
    feed = read_table(spark, tables_dir, FEED)
    cut = feed.agg(F.percentile_approx("batch_id", 0.5).alias("cut")).first()["cut"]
    return restarted_trend_windows(spark, feed, model, cutoffs, cut)


def restarted_trend_windows(spark: SparkSession, feed: DataFrame, model: M.LinearModel,
                            cutoffs: DataFrame, cut: int) -> DataFrame:
    """Score the feed's closed windows in two runs over one checkpoint, the first up to batch ``cut``.

    A run that has read everything there is closes windows in an extra micro-batch
    without data. The first run leaves that out: more of the feed is to come, and its
    first rides may still belong to those windows.
    """
    base = work_dir(spark, "trend-restart")

    def run(arrived: DataFrame, append: bool) -> DataFrame:
        write_batch_files(arrived, f"{base}/batches", append=append,
                          batches_per_file=WINDOW_BATCHES_PER_FILE)
        lines = read_batch_files(spark, f"{base}/batches", WINDOW_FILES_PER_TRIGGER)
        scored = live.score_trend_lines(lines, model, cutoffs=cutoffs)
        run_until_done(scored, f"{base}/sink", f"{base}/checkpoint")
        return read_sink(spark, f"{base}/sink", schema=scored.schema)

    before = spark.conf.get(NO_DATA_BATCHES)
    spark.conf.set(NO_DATA_BATCHES, "false")
    try:
        run(feed.where(F.col("batch_id") <= cut), append=False)
    finally:
        spark.conf.set(NO_DATA_BATCHES, before)
    return run(feed.where(F.col("batch_id") > cut), append=True)


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each feed ride, how many of its five sliding windows still counted it."""
    return replay.replay_late_counts(_timed_feed(spark, tables_dir))


def stream_watermark_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watermark of the live trend stream after each micro-batch."""
    return replay.replay_watermarks(_timed_feed(spark, tables_dir))


def stream_window_emission_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each emitted sliding window, the batch after which the watermark closed it."""
    windows = stream_sliding_avg_fare(spark, tables_dir)
    return replay.closing_batches(windows, _timed_feed(spark, tables_dir))


def late_fare_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each closed sliding window that missed late rides, with its live and its complete mean fare.

    One stream publishes the windows, another keeps the late rides; the corrections are a table of their own.
    """
    lines, cutoffs = replayed_feed(spark, tables_dir)
    base = work_dir(spark, "late-fares")
    streams = {"windows": live.windowed_fares(lines, cutoffs=cutoffs, with_count=True), "late": late_rides(lines, cutoffs)}
    watch([start_append(stream, f"{base}/{name}", f"{base}/checkpoint/{name}", available_now=True) for name, stream in streams.items()])
    windows, late = (read_sink(spark, f"{base}/{name}", schema=stream.schema) for name, stream in streams.items())
    corrected_windows(late, windows).write.parquet(f"{base}/corrections")
    return spark.read.parquet(f"{base}/corrections")


# --- the same results restated in DuckDB SQL over the tables, for tests ------------

_COUNTED_SLIDING = f"""
WITH {P.FEED_PARSED}, {P.FEED_MARKS},
pairs AS (
    SELECT f.batch_id, f.fare_amount, c.cutoff,
           time_bucket(INTERVAL 1 MINUTE, f.event_time) - to_minutes(i) AS window_start
    FROM feed_timed f JOIN feed_cutoffs c USING (batch_id), range(5) t(i)
    WHERE f.event_time IS NOT NULL),
counted AS (
    SELECT * FROM pairs
    WHERE cutoff IS NULL OR window_start + INTERVAL 5 MINUTE > cutoff),
windows AS (
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, avg(fare_amount) AS avg_fare
    FROM counted GROUP BY window_start
    HAVING window_start + INTERVAL 5 MINUTE <= (SELECT final_watermark FROM final_mark))"""

STREAM_SLIDING_AVG_FARE_SQL = _COUNTED_SLIDING + """
SELECT window_start, window_end, avg_fare FROM windows"""

STREAM_TUMBLING_AVG_FARE_SQL = f"""
WITH {P.FEED_PARSED}, {P.FEED_MARKS},
assigned AS (
    SELECT f.fare_amount, c.cutoff, time_bucket(INTERVAL 5 MINUTE, f.event_time) AS window_start
    FROM feed_timed f JOIN feed_cutoffs c USING (batch_id) WHERE f.event_time IS NOT NULL)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, avg(fare_amount) AS avg_fare
FROM assigned
WHERE cutoff IS NULL OR window_start + INTERVAL 5 MINUTE > cutoff
GROUP BY window_start
HAVING window_start + INTERVAL 5 MINUTE <= (SELECT final_watermark FROM final_mark)"""

STREAM_TREND_SCORING_STORED_SQL = _COUNTED_SLIDING + f""",
{P.newest_model('fare_trend_by_time', 'model')}
SELECT window_start, window_end, avg_fare,
       intercept + coefficients[1] * hour(window_start) + coefficients[2] * minute(window_start)
         AS predicted_next_avg_fare
FROM windows, model"""

STREAM_TREND_SCORING_SQL = _COUNTED_SLIDING + f""",
{P.HISTORY_PARSED}, {P.HISTORY_TUMBLING}, {P.TREND_FIT}
SELECT window_start, window_end, avg_fare,
       b + wh * hour(window_start) + wm * minute(window_start) AS predicted_next_avg_fare
FROM windows, trend_fit"""

STREAM_LATE_DATA_SQL = f"""
WITH {P.FEED_PARSED}, {P.FEED_MARKS}
SELECT f.line_id, f.batch_id, f.event_time,
       CAST((SELECT count(*) FROM range(5) t(i)
             WHERE c.cutoff IS NULL OR time_bucket(INTERVAL 1 MINUTE, f.event_time)
                   + to_minutes(5 - i) > c.cutoff) AS INTEGER) AS windows_counted
FROM feed_timed f JOIN feed_cutoffs c USING (batch_id)
WHERE f.event_time IS NOT NULL"""

STREAM_WATERMARK_PROGRESS_SQL = f"""
WITH {P.FEED_PARSED}, {P.FEED_MARKS}
SELECT batch_id, watermark FROM feed_marks"""

STREAM_WINDOW_EMISSION_BATCH_SQL = _COUNTED_SLIDING + """
SELECT w.window_start, w.window_end,
       (SELECT min(batch_id) FROM feed_marks m WHERE m.watermark >= w.window_end) AS closing_batch_id
FROM windows w"""

STREAM_APPEND_SINK_SQL = f"""
WITH {P.FEED_PARSED}
SELECT line_id, batch_id, trip_id, driver_id, distance_km, fare_amount, timestamp
FROM feed_parsed"""

STREAM_LINE_SOURCE_SQL = "SELECT value FROM ride_feed"

LATE_FARE_CORRECTIONS_SQL = f"""
WITH {P.FEED_PARSED}, {P.FEED_MARKS},
pairs AS (
    SELECT f.fare_amount, time_bucket(INTERVAL 1 MINUTE, f.event_time) - to_minutes(i) AS window_start,
           coalesce(time_bucket(INTERVAL 1 MINUTE, f.event_time) - to_minutes(i) + INTERVAL 5 MINUTE <= c.cutoff, FALSE) AS is_late
    FROM feed_timed f JOIN feed_cutoffs c USING (batch_id), range(5) t(i) WHERE f.event_time IS NOT NULL)
SELECT window_start, count(*) FILTER (is_late) AS late_rides, avg(fare_amount) FILTER (NOT is_late) AS live_avg_fare,
       avg(fare_amount) AS corrected_avg_fare
FROM pairs GROUP BY window_start HAVING count(*) FILTER (is_late) > 0"""
