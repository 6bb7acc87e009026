"""Jobs that choose what the models are trained on and how they see it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.operators import models as M
from faresight.operators.left_out_weeks import left_out_rmse
from faresight.operators.minute_fares import minute_means, per_minute
from faresight.operators.normal_rides import fit_normal_rides, removed_in_round
from faresight.operators.rides import cast_measures, history_rides
from faresight.operators.windows import with_time_features
from faresight.plans.fare import model_frame
from faresight.session import checkpoint_root, use_utc, work_dir
from faresight.sources.tables import HISTORY, read_table


def outlier_free_fare_model(spark: SparkSession, tables_dir: str, model_path: str | None = None, removed_path: str | None = None) -> DataFrame:
    """Fit and store the fare model on normal rides only; one row on the fit and its rounds.

    Removed rides are written to ``removed_path`` with the round that removed them.
    """
    rides = cast_measures(read_table(spark, tables_dir, HISTORY))
    found = fit_normal_rides(rides)
    M.save_model(found.fit.pipeline, model_path or f"{work_dir(spark, 'normal-fare-model')}/model")
    removed = rides.withColumn("removed_in_round", removed_in_round(found.removing)).where("removed_in_round > 0")
    removed.write.mode("append").parquet(removed_path or work_dir(spark, "removed-rides"))
    return model_frame(spark, found.fit.model, {
        "rmse": (found.rmse, T.DoubleType()), "num_rows": (found.fit.num_rows, T.LongType()),
        "num_outliers": (found.num_outliers, T.LongType()), "num_rounds": (found.num_rounds, T.IntegerType())})


def select_trend_model(history: DataFrame, model_path: str) -> DataFrame:
    """Fit the trend model on each form of the time of day, test both on weeks left out, and store the better one.

    The stored model names its features, from which scoring computes the same form. One row per form.
    """
    spark = history.sparkSession
    use_utc(spark)
    checkpoint_root(spark)
    windows = minute_means(per_minute(history_rides(history)), slide=None).where(F.col(M.TREND_LABEL).isNotNull())
    windows = with_time_features(windows.checkpoint())
    fits = {name: M.fit_linear(windows, features, M.TREND_LABEL, name=M.TREND_MODEL) for name, features in M.TIME_ENCODINGS.items()}
    errors = {name: left_out_rmse(windows, features, M.TREND_LABEL) for name, features in M.TIME_ENCODINGS.items()}
    plain, cyclical = errors["plain"], errors["cyclical"]
    # differences from rounding alone count as equal
    chosen = "cyclical" if plain is not None and cyclical < plain * (1 - 1e-9) - 1e-9 else "plain"
    M.save_model(fits[chosen].pipeline, model_path)
    rows = [(name, list(fit.model.coefficients), fit.model.intercept, errors[name], name == chosen) for name, fit in fits.items()]
    return spark.createDataFrame(rows, "encoding string, coefficients array<double>, intercept double, test_rmse double, chosen boolean")


def trend_model_selection(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Choose between plain and cyclical time of day for the trend model of history."""
    return select_trend_model(read_table(spark, tables_dir, HISTORY), model_path or f"{work_dir(spark, 'chosen-trend-model')}/model")
