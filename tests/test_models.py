"""Fits, reports, storage and serving of the linear models."""

import pytest
from pyspark.sql import functions as F

from faresight.operators import models as M
from faresight.operators.scoring import score
from faresight.plans.fare import fit_fare_model, score_history
from tests.rows import HISTORY_SCHEMA


def _history(spark, rows):
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


SMALL = [("t1", "1", "1", "5", "2024-01-01 00:00:00"),
         ("t2", "1", "2", "8", "2024-01-01 00:01:00"),
         ("t3", "1", "3", "9", "2024-01-01 00:02:00"),
         ("t4", "1", "4", "14", "2024-01-01 00:03:00")]


def test_small_fit_recovers_hand_computed_line_and_report(spark):
    result = fit_fare_model(_history(spark, SMALL))
    assert result.model.coefficients[0] == pytest.approx(2.8, abs=1e-9)
    assert result.model.intercept == pytest.approx(2.0, abs=1e-9)
    assert result.rmse == pytest.approx(0.7 ** 0.5, abs=1e-9)
    assert result.r2 == pytest.approx(14 / 15, abs=1e-9)
    assert result.num_rows == 4
    scored = {r["trip_id"]: r for r in score_history(_history(spark, SMALL), result.model).collect()}
    assert scored["t3"]["predicted_fare"] == pytest.approx(10.4)
    assert scored["t3"]["deviation"] == pytest.approx(1.4)


def test_fit_skips_unreadable_rows_and_keeps_repeats(spark):
    dirty = SMALL + [("t5", "1", "n/a", "3", "x"), ("t6", "1", "2", "$4", "x"), SMALL[0]]
    result = fit_fare_model(_history(spark, dirty))
    assert result.num_rows == 5


def test_published_scoring_values_are_reproduced(spark):
    # A model with the published slope and intercept scores published rides exactly.
    model = M.LinearModel(("distance_km",), (-0.24581405447684873,), 98.14945308613359)
    rows = spark.createDataFrame([(19.85, 101.6), (49.5, 57.23), (5.94, 93.26)],
                                 "distance_km double, fare_amount double")
    out = score(rows, model).orderBy("distance_km").collect()
    assert out[0]["predicted_fare"] == pytest.approx(96.68931760254111, abs=1e-9)
    assert out[1]["deviation"] == pytest.approx(8.329955895231848, abs=1e-9)
    assert out[2]["predicted_fare"] == pytest.approx(85.98165738952957, abs=1e-9)


EXACT_TREND = [("a", "1", "1", "11", "2024-01-01 01:00:00"),
               ("b", "1", "1", "13", "2024-01-01 01:04:59"),
               ("c", "1", "1", "14.5", "2024-01-01 01:05:00"),
               ("d", "1", "1", "14", "2024-01-01T02:00:30"),
               ("e", "1", "1", "19", "2024-01-01 02:12:00.250"),
               ("f", "1", "1", "50", "2024-02-30 02:12:00")]


def test_save_then_load_predicts_the_same_and_newest_is_served(spark, scratch):
    history = _history(spark, SMALL)
    first = fit_fare_model(history)
    path = f"{scratch}/model"
    M.save_model(first.pipeline, path)
    pipeline, loaded = M.load_model(path)
    assert loaded == first.model
    rows = spark.range(5).select(F.col("id").cast("double").alias("distance_km"))
    ml = pipeline.transform(rows).select("distance_km", "prediction").collect()
    ours = rows.select("distance_km", loaded.prediction().alias("p")).collect()
    assert [r["prediction"] for r in ml] == pytest.approx([r["p"] for r in ours], abs=1e-12)
    second = fit_fare_model(_history(spark, SMALL[:3]))
    M.save_model(second.pipeline, path)
    assert M.load_model(path)[1] == second.model
    assert len(M.stored_versions(spark, path)) == 2


def test_train_or_reuse_trains_once_then_reuses(spark, scratch):
    path = f"{scratch}/model"
    model, fitted = M.train_or_reuse(spark, path, lambda: fit_fare_model(_history(spark, SMALL)))
    assert fitted is not None
    again, refit = M.train_or_reuse(spark, path, lambda: pytest.fail("must not refit"))
    assert refit is None and again == model


def test_train_or_reuse_refuses_to_overwrite_an_unreadable_model(spark, scratch):
    path = f"{scratch}/broken"
    spark.range(1).write.parquet(path)
    with pytest.raises(M.ModelError):
        M.train_or_reuse(spark, path, lambda: fit_fare_model(_history(spark, SMALL)))


def test_fit_does_not_depend_on_partitioning(spark):
    history = _history(spark, SMALL * 3)
    one = fit_fare_model(history.coalesce(1)).model
    many = fit_fare_model(history.repartition(7)).model
    assert one.coefficients == pytest.approx(many.coefficients, abs=1e-9)
    assert one.intercept == pytest.approx(many.intercept, abs=1e-9)


def test_newest_stored_version_is_served(spark):
    models = spark.createDataFrame(
        [(1, "fare_by_distance", 1, ["distance_km"], "fare_amount", [1.0], 0.0),
         (2, "fare_by_distance", 3, ["distance_km"], "fare_amount", [3.0], 1.0),
         (3, "fare_by_distance", 2, ["distance_km"], "fare_amount", [2.0], 0.5)],
        "model_id long, model_name string, version int, feature_names array<string>, "
        "label_name string, coefficients array<double>, intercept double")
    newest = M.newest_model(models, M.FARE_MODEL)
    assert newest.version == 3 and newest.coefficients == (3.0,)
    assert M.newest_versions(models).collect()[0]["version"] == 3
