"""The live service: train from a CSV export, then score rides and fare trends as the feed arrives.

    python -m faresight serve --history rides.csv --feed feed/ --models models/ --out out/ --checkpoint chk/
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faresight.operators import models as M
from faresight.plans import sql_parts as P
from faresight.plans.fare import fit_fare_model
from faresight.plans.live import ordered_feed, run_fare_app, run_trend_app
from faresight.session import build_session, use_utc, work_dir
from faresight.sources.feed_files import read_line_files
from faresight.sources.history_csv import read_history_csv
from faresight.sources.tables import HISTORY, read_table
from faresight.streaming.alerts import fare_alerts
from faresight.streaming.sinks import read_sink, run_until_done, watch

# A deviation of more than so many root mean squared errors of the model raises an alert.
ALERT_ERRORS = 3.0

REPORT = "job string, coefficients array<double>, intercept double, rows_written bigint"


def run_live_service(spark: SparkSession, history_csv: str, lines: DataFrame, models_path: str, out_path: str | None, checkpoint: str,
                     until_end: bool = False, cutoffs: DataFrame | None = None) -> DataFrame:
    """Train what is not stored yet, score rides and windows until the feed ends or a stream fails, and report on both jobs.

    Scored rides go to ``out_path``/fares, closed windows to ``out_path``/windows, lines without a usable
    distance to ``out_path``/unscorable and training reports to ``out_path``/training, each row once, also after a restart with the same
    checkpoint. Without ``out_path`` both are shown on the console and no rows are counted. ``until_end`` stops when
    all of the feed that is there has been read. ``cutoffs`` serves to replay an archive, see ``live.windowed_fares``.
    """
    use_utc(spark)
    history = read_history_csv(spark, history_csv)
    sink = {"sink_format": "parquet" if out_path else "console", "available_now": until_end, "report_path": f"{out_path}/training" if out_path else None}
    places = {"fare": f"{out_path}/fares" if out_path else None, "trend": f"{out_path}/windows" if out_path else None}
    queries: list[StreamingQuery] = []
    try:
        started, fare_fit = run_fare_app(spark, history, lines, f"{models_path}/fare", places["fare"], f"{checkpoint}/fare",
                                         quarantine_path=f"{out_path}/unscorable" if out_path else None, handle_invalid="skip", **sink)
        queries += started
        started, trend_fit = run_trend_app(spark, history, lines, f"{models_path}/trend", places["trend"], f"{checkpoint}/trend", cutoffs=cutoffs, **sink)
        queries.append(started)
    except Exception:
        for query in queries:
            query.stop()
        raise
    for fit in (fare_fit, trend_fit):
        if fit is not None:
            print(f"trained {fit.model.name}: {fit.report()}")
    watch(queries)
    report = []
    for job, name in (("fare", M.FARE_MODEL), ("trend", M.TREND_MODEL)):
        model = M.load_model(f"{models_path}/{job}", name, spark)[1]
        written = read_sink(spark, places[job]).count() if out_path else None
        report.append((job, list(model.coefficients), model.intercept, written))
    return spark.createDataFrame(report, REPORT)


def main(args: list[str]) -> None:
    parser = argparse.ArgumentParser(prog="faresight serve", description=(__doc__ or "").splitlines()[0])
    parser.add_argument("--history", required=True, help="ride history as CSV with a header line")
    parser.add_argument("--feed", required=True, help="folder in which files of JSON lines arrive")
    parser.add_argument("--models", required=True, help="where trained models are stored and found again")
    parser.add_argument("--out", help="folder for scored rides and windows; without it they are shown on the console")
    parser.add_argument("--checkpoint", required=True, help="where the streams keep their progress")
    parser.add_argument("--until-end", action="store_true", help="stop when the feed that is there has been read")
    parser.add_argument("--master")
    given = parser.parse_args(args)
    spark = build_session("faresight-serve", given.master)
    report = run_live_service(spark, given.history, read_line_files(spark, given.feed, 1000), given.models, given.out, given.checkpoint, given.until_end)
    report.show(truncate=False)


# --- jobs over a folder of tables -----------------------------------------------------

def fare_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts on the archived feed, read as a stream: each trip with a fare far from the line fitted on history, once."""
    use_utc(spark)
    fit = fit_fare_model(read_table(spark, tables_dir, HISTORY))
    alerts = fare_alerts(ordered_feed(spark, tables_dir), fit.model, ALERT_ERRORS * fit.rmse)
    base = work_dir(spark, "fare-alerts")
    run_until_done(alerts, f"{base}/sink", f"{base}/checkpoint", state_partitions=2)
    return read_sink(spark, f"{base}/sink", schema=alerts.schema)


# --- the same result restated in DuckDB SQL over the tables, for tests ----------------

FARE_ANOMALY_ALERTS_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.FARE_FIT}, {P.FEED_PARSED},
spread AS (
    SELECT sqrt(avg((fare_amount - intercept - slope * distance_km) ** 2)) AS rmse
    FROM history_parsed, fare_fit WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL),
scored AS (
    SELECT line_id, batch_id, trip_id, driver_id, distance_km, fare_amount, intercept + slope * distance_km AS predicted_fare,
           abs(fare_amount - (intercept + slope * distance_km)) AS deviation
    FROM feed_parsed, fare_fit)
SELECT line_id, trip_id, driver_id, distance_km, fare_amount, predicted_fare, deviation
FROM scored, spread WHERE deviation > 3 * rmse
QUALIFY trip_id IS NULL OR row_number() OVER (PARTITION BY trip_id ORDER BY batch_id, line_id) = 1"""
