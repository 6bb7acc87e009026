"""Fare-versus-distance model: fit, store, report, back-score and evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.operators import models as M
from faresight.operators.evaluation import regression_quality
from faresight.operators.joins import join_small
from faresight.operators.rides import cast_measures, feed_rides
from faresight.operators.scoring import deviation, feature_vector, score
from faresight.plans import sql_parts as P
from faresight.session import use_utc, work_dir
from faresight.sources.tables import FEED, HISTORY, MODELS, read_table

SCORED = ["trip_id", "driver_id", "distance_km", "fare_amount", "predicted_fare", "deviation"]


def fit_fare_model(history: DataFrame) -> M.FitResult:
    """Least-squares fare = intercept + slope x distance on readable history rows."""
    return M.fit_linear(cast_measures(history), M.FARE_FEATURES, M.FARE_LABEL, name=M.FARE_MODEL)


def fit_fare_model_on_feed(feed: DataFrame) -> M.FitResult:
    """The same fit on decoded feed lines (a refit on fresh data)."""
    return M.fit_linear(feed_rides(feed), M.FARE_FEATURES, M.FARE_LABEL, name=M.FARE_MODEL)


def score_history(history: DataFrame, model: M.LinearModel) -> DataFrame:
    """Every history row with a readable distance, scored; raw ids kept."""
    return score(cast_measures(history), model).select(*SCORED)


def model_frame(spark: SparkSession, model: M.LinearModel, extra: dict | None = None) -> DataFrame:
    """One row describing a model: coefficients, intercept and any extra fields."""
    fields = [T.StructField("coefficients", T.ArrayType(T.DoubleType())),
              T.StructField("intercept", T.DoubleType())]
    values = [[float(w) for w in model.coefficients], float(model.intercept)]
    for name, (value, dtype) in (extra or {}).items():
        fields.append(T.StructField(name, dtype))
        values.append(value)
    return spark.createDataFrame([tuple(values)], T.StructType(fields))


# --- jobs over a folder of tables -------------------------------------------------

def backscore_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every historical ride with the model fitted on that same history."""
    history = read_table(spark, tables_dir, HISTORY)
    return score_history(history, fit_fare_model(history).model)


def fare_model_training(spark: SparkSession, tables_dir: str, model_path: str | None = None
                        ) -> DataFrame:
    """Fit and store the fare model; return its in-sample report (one row)."""
    history = read_table(spark, tables_dir, HISTORY)
    result = fit_fare_model(history)
    M.save_model(result.pipeline, model_path or f"{work_dir(spark, 'fare-model')}/model")
    return model_frame(spark, result.model, {
        "rmse": (result.rmse, T.DoubleType()), "r2": (result.r2, T.DoubleType()),
        "num_rows": (result.num_rows, T.LongType())})


def model_save_load(spark: SparkSession, tables_dir: str, model_path: str | None = None
                    ) -> DataFrame:
    """Fit, store (as the newest version at the location), load back; describe it."""
    history = read_table(spark, tables_dir, HISTORY)
    path = model_path or f"{work_dir(spark, 'fare-model')}/model"
    M.save_model(fit_fare_model(history).pipeline, path)
    _, loaded = M.load_model(path, spark=spark)
    return model_frame(spark, loaded, {
        "feature_names": (list(loaded.feature_names), T.ArrayType(T.StringType()))})


def model_train_or_reuse(spark: SparkSession, tables_dir: str, model_path: str | None = None
                         ) -> DataFrame:
    """The fare model to serve: the stored one if present, else a new stored fit."""
    history = read_table(spark, tables_dir, HISTORY)
    path = model_path or f"{work_dir(spark, 'fare-model')}/model"
    model, fitted = M.train_or_reuse(spark, path, lambda: fit_fare_model(history))
    return model_frame(spark, model, {"trained": (fitted is not None, T.BooleanType())})


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride's parsed distance as the fare model's one-element feature vector."""
    rides = cast_measures(read_table(spark, tables_dir, HISTORY))
    return (rides.where(F.col("distance_km").isNotNull())
            .select("trip_id", "distance_km", feature_vector(M.FARE_FEATURES).alias("features")))


def fare_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History scored with the newest stored fare model: the anomaly score."""
    model = M.newest_model(read_table(spark, tables_dir, MODELS), M.FARE_MODEL)
    scored = score_history(read_table(spark, tables_dir, HISTORY), model)
    return scored.select("trip_id", "distance_km", "fare_amount", "predicted_fare", "deviation")


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the fare line on the decoded live feed."""
    result = fit_fare_model_on_feed(read_table(spark, tables_dir, FEED))
    return model_frame(spark, result.model, {"num_rows": (result.num_rows, T.LongType())})


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded feed line scored with the newest stored fare model."""
    model = M.newest_model(read_table(spark, tables_dir, MODELS), M.FARE_MODEL)
    rides = feed_rides(read_table(spark, tables_dir, FEED), keep=["line_id"])
    return score(rides, model).select("line_id", "trip_id", "distance_km", "fare_amount",
                                      "predicted_fare", "deviation")


def score_all_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded feed line scored with every stored fare model version.

    The versions table is joined on the model name after a size check, so the
    lines are never shuffled while the (few) versions are shipped to each task.
    """
    versions = (read_table(spark, tables_dir, MODELS)
                .where(F.col("model_name") == M.FARE_MODEL)
                .select("model_name", "version",
                        F.col("coefficients")[0].alias("slope"), "intercept"))
    rides = (feed_rides(read_table(spark, tables_dir, FEED), keep=["line_id"])
             .where(F.col("distance_km").isNotNull())
             .withColumn("model_name", F.lit(M.FARE_MODEL)))
    paired = join_small(rides, versions, on="model_name")
    predicted = F.col("intercept") + F.col("slope") * F.col("distance_km")
    return paired.select("line_id", "version", predicted.alias("predicted_fare"),
                         deviation("fare_amount", predicted).alias("deviation"))


def fare_model_feed_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-sample quality on the feed of the fare model fitted on history."""
    model = fit_fare_model(read_table(spark, tables_dir, HISTORY)).model
    rides = feed_rides(read_table(spark, tables_dir, FEED))
    scored = score(rides.where(F.col("fare_amount").isNotNull()), model)
    return regression_quality(scored, "fare_amount", "predicted_fare")


def driver_deviation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: rides scored, mean and largest deviation from the history fare model.

    Drivers whose rides sit far from the fare line stand out here. The
    aggregate is combined map-side, so a driver holding a large share of all
    rides costs one partial row per partition, not one task's worth of rides.
    """
    history = read_table(spark, tables_dir, HISTORY)
    scored = score_history(history, fit_fare_model(history).model)
    return (scored.where(F.col("deviation").isNotNull())
            .groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.avg("deviation").alias("mean_deviation"),
                 F.max("deviation").alias("max_deviation"),
                 F.avg("fare_amount").alias("mean_fare"),
                 F.avg("predicted_fare").alias("mean_predicted_fare")))


def training_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample quality of both models fitted on history, one row per model."""
    from faresight.plans.trend import fit_trend_model

    use_utc(spark)
    history = read_table(spark, tables_dir, HISTORY)
    return M.report_frame(spark, [fit_fare_model(history), fit_trend_model(history)])


# --- the same results restated in DuckDB SQL over the tables, for tests ------------

BACKSCORE_FARES_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.FARE_FIT}
SELECT trip_id, driver_id, distance_km, fare_amount,
       intercept + slope * distance_km AS predicted_fare,
       abs(fare_amount - (intercept + slope * distance_km)) AS deviation
FROM history_parsed, fare_fit WHERE distance_km IS NOT NULL"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {P.HISTORY_PARSED}
SELECT trip_id, distance_km, [distance_km] AS features
FROM history_parsed WHERE distance_km IS NOT NULL"""

FARE_MODEL_TRAINING_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.FARE_FIT},
residuals AS (
    SELECT fare_amount - (intercept + slope * distance_km) AS r, fare_amount AS y
    FROM history_parsed, fare_fit
    WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL)
SELECT [(SELECT slope FROM fare_fit)] AS coefficients, (SELECT intercept FROM fare_fit) AS intercept,
       sqrt(avg(r * r)) AS rmse, 1 - sum(r * r) / (var_pop(y) * count(*)) AS r2,
       count(*) AS num_rows
FROM residuals"""

FARE_DEVIATION_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.newest_model('fare_by_distance', 'model')}
SELECT trip_id, distance_km, fare_amount,
       intercept + coefficients[1] * distance_km AS predicted_fare,
       abs(fare_amount - (intercept + coefficients[1] * distance_km)) AS deviation
FROM history_parsed, model WHERE distance_km IS NOT NULL"""

LINEAR_FIT_SQL = f"""
WITH {P.FEED_PARSED}
SELECT [regr_slope(fare_amount, distance_km)] AS coefficients,
       regr_intercept(fare_amount, distance_km) AS intercept,
       regr_count(fare_amount, distance_km) AS num_rows
FROM feed_parsed"""

BATCH_SCORE_SQL = f"""
WITH {P.FEED_PARSED}, {P.newest_model('fare_by_distance', 'model')}
SELECT line_id, trip_id, distance_km, fare_amount,
       intercept + coefficients[1] * distance_km AS predicted_fare,
       abs(fare_amount - (intercept + coefficients[1] * distance_km)) AS deviation
FROM feed_parsed, model WHERE distance_km IS NOT NULL"""

SCORE_ALL_MODEL_VERSIONS_SQL = f"""
WITH {P.FEED_PARSED}
SELECT line_id, version, intercept + coefficients[1] * distance_km AS predicted_fare,
       abs(fare_amount - (intercept + coefficients[1] * distance_km)) AS deviation
FROM feed_parsed JOIN fare_models ON model_name = 'fare_by_distance'
WHERE distance_km IS NOT NULL"""

FARE_MODEL_FEED_EVALUATION_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.FARE_FIT}, {P.FEED_PARSED},
errors AS (
    SELECT fare_amount AS y, fare_amount - (intercept + slope * distance_km) AS e
    FROM feed_parsed, fare_fit
    WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL)
SELECT count(*) AS num_rows, sqrt(avg(e * e)) AS rmse,
       1 - sum(e * e) / (var_pop(y) * count(*)) AS r2, avg(abs(e)) AS mean_deviation
FROM errors"""

STREAM_FARE_SCORING_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.FARE_FIT}, {P.FEED_PARSED}
SELECT trip_id, driver_id, distance_km, fare_amount,
       intercept + slope * distance_km AS predicted_fare,
       abs(fare_amount - (intercept + slope * distance_km)) AS deviation
FROM feed_parsed, fare_fit WHERE distance_km IS NOT NULL"""

STREAM_FARE_SCORING_STORED_SQL = f"""
WITH {P.FEED_PARSED}, {P.newest_model('fare_by_distance', 'model')}
SELECT trip_id, driver_id, distance_km, fare_amount,
       intercept + coefficients[1] * distance_km AS predicted_fare,
       abs(fare_amount - (intercept + coefficients[1] * distance_km)) AS deviation
FROM feed_parsed, model WHERE distance_km IS NOT NULL"""

STREAM_FARE_SCORING_STRICT_SQL = f"""
WITH {P.FEED_PARSED}, {P.newest_model('fare_by_distance', 'model')},
first_bad AS (SELECT min(batch_id) AS b FROM feed_parsed WHERE distance_km IS NULL)
SELECT trip_id, driver_id, distance_km, fare_amount,
       intercept + coefficients[1] * distance_km AS predicted_fare,
       abs(fare_amount - (intercept + coefficients[1] * distance_km)) AS deviation
FROM feed_parsed, model, first_bad
WHERE b IS NULL OR batch_id < b"""

REPLAY_HISTORY_FARE_SCORING_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.FARE_FIT}
SELECT trip_id,
       TRY_CAST(NULLIF(regexp_extract(driver_id, '^\\s*([+-]?\\d+)\\s*$', 1), '') AS INTEGER)
         AS driver_id,
       distance_km, fare_amount,
       intercept + slope * distance_km AS predicted_fare,
       abs(fare_amount - (intercept + slope * distance_km)) AS deviation
FROM history_parsed, fare_fit WHERE distance_km IS NOT NULL"""

DRIVER_DEVIATION_SUMMARY_SQL = f"""
WITH {P.HISTORY_PARSED}, {P.FARE_FIT},
scored AS (
    SELECT driver_id, fare_amount, intercept + slope * distance_km AS predicted_fare,
           abs(fare_amount - (intercept + slope * distance_km)) AS deviation
    FROM history_parsed, fare_fit WHERE distance_km IS NOT NULL)
SELECT driver_id, count(*) AS rides, avg(deviation) AS mean_deviation,
       max(deviation) AS max_deviation, avg(fare_amount) AS mean_fare,
       avg(predicted_fare) AS mean_predicted_fare
FROM scored WHERE deviation IS NOT NULL GROUP BY driver_id"""
