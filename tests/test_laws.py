"""Laws of the jobs that have no SQL restatement, on the odd tables."""

from pyspark.sql import functions as F

from faresight.functions.parsing import WIRE_TIME_FORMAT, decode_ride, parse_decimal
from faresight.functions.parsing import parse_event_time, parse_integer
from faresight.plans import fare, ingest
from tests.conftest import data_dir


def test_exported_lines_decode_to_the_parsed_history(spark, scratch):
    tables = data_dir("odd")
    lines = ingest.json_lines_export(spark, tables, out_path=f"{scratch}/lines")
    decoded = lines.select(decode_ride("line").alias("r")).select("r.*")
    history = spark.read.parquet(f"{tables}/ride_history.parquet")
    expected = history.select(
        "trip_id", parse_integer("driver_id").alias("driver_id"),
        parse_decimal("distance_km").alias("distance_km"),
        parse_decimal("fare_amount").alias("fare_amount"),
        F.date_format(parse_event_time("timestamp"), WIRE_TIME_FORMAT).alias("timestamp"))
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0
    written = spark.read.text(f"{scratch}/lines")
    assert written.count() == history.count()


def test_train_or_reuse_second_run_returns_the_first_model(spark, scratch):
    tables = data_dir("odd")
    first = fare.model_train_or_reuse(spark, tables, model_path=f"{scratch}/m").first()
    second = fare.model_train_or_reuse(spark, tables, model_path=f"{scratch}/m").first()
    assert first["trained"] is True and second["trained"] is False
    assert first["coefficients"] == second["coefficients"]
    assert first["intercept"] == second["intercept"]


def test_save_load_round_trip_keeps_the_fit(spark, scratch):
    tables = data_dir("odd")
    loaded = fare.model_save_load(spark, tables, model_path=f"{scratch}/m").first()
    trained = fare.fare_model_training(spark, tables, model_path=f"{scratch}/m2").first()
    assert loaded["coefficients"] == trained["coefficients"]
    assert loaded["intercept"] == trained["intercept"]
    assert loaded["feature_names"] == ["distance_km"]
