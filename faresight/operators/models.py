"""Linear fare models: fit, report, store, load and apply.

A model is fitted with MLlib (``VectorAssembler`` + ``LinearRegression``,
ordinary least squares with an intercept and no penalty) and stored as one
``PipelineModel``, so the feature order travels with the coefficients. For
serving, the coefficients are lifted into a plain ``LinearModel`` and applied as
column arithmetic: the prediction stays a JVM expression inside whole-stage code
generation on tables and streams, with no vector column in the hot path.
"""

from __future__ import annotations

import math
import time
import uuid
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresight.operators.moments import moments

FARE_MODEL = "fare_by_distance"
TREND_MODEL = "fare_trend_by_time"
FARE_FEATURES = ("distance_km",)
FARE_LABEL = "fare_amount"
TREND_FEATURES = ("hour_of_day", "minute_of_hour")
TREND_LABEL = "avg_fare"
TIME_ENCODINGS = {"plain": TREND_FEATURES, "cyclical": ("hour_sin", "hour_cos", "minute_sin", "minute_cos")}


class ModelError(RuntimeError):
    """A model cannot be fitted, stored or loaded as asked."""


@dataclass(frozen=True)
class LinearModel:
    """prediction = intercept + sum(coefficients[i] * features[i])."""

    feature_names: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    label_name: str = FARE_LABEL
    name: str = FARE_MODEL
    version: int | None = None

    def __post_init__(self) -> None:
        if len(self.feature_names) != len(self.coefficients):
            raise ModelError("one coefficient per feature is required")

    def prediction(self, features: dict[str, Column] | None = None) -> Column:
        """The prediction as a column expression over the feature columns."""
        features = features or {}
        terms = [F.lit(float(w)) * features.get(name, F.col(name)).cast("double")
                 for name, w in zip(self.feature_names, self.coefficients)]
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        return total + F.lit(float(self.intercept))

    @classmethod
    def from_pipeline(cls, model: PipelineModel, name: str = FARE_MODEL,
                      label_name: str | None = None) -> "LinearModel":
        assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
        regression = next(s for s in model.stages if isinstance(s, LinearRegressionModel))
        return cls(feature_names=tuple(assembler.getInputCols()),
                   coefficients=tuple(float(w) for w in regression.coefficients.toArray()),
                   intercept=float(regression.intercept),
                   label_name=label_name or regression.getLabelCol(), name=name)


@dataclass(frozen=True)
class FitResult:
    """A fitted pipeline with its in-sample report, captured at fit time."""

    pipeline: PipelineModel
    model: LinearModel
    num_rows: int
    rmse: float
    r2: float
    extra: dict[str, Any] = field(default_factory=dict)

    def report(self) -> dict[str, Any]:
        return {"model_name": self.model.name, "num_rows": self.num_rows,
                "coefficients": list(self.model.coefficients),
                "intercept": self.model.intercept, "rmse": self.rmse, "r2": self.r2}


def training_pipeline(features: tuple[str, ...], label: str,
                      handle_invalid: str = "error") -> Pipeline:
    """Feature assembly followed by unpenalised least squares with an intercept."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid=handle_invalid)
    regression = LinearRegression(featuresCol="features", labelCol=label,
                                  predictionCol="prediction", regParam=0.0,
                                  elasticNetParam=0.0, fitIntercept=True,
                                  standardization=True, solver="normal")
    return Pipeline(stages=[assembler, regression])


def fit_linear(rows: DataFrame, features: tuple[str, ...], label: str,
               name: str = FARE_MODEL) -> FitResult:
    """Fit on the rows whose features and label are all non-NULL.

    A line (one feature) takes one pass: the rows are summed up, and MLlib fits two points that
    have the same least-squares line. With more features MLlib reads the rows twice, for the fit and for its report, so
    give it a small or stored table.
    """
    usable = rows.select(*[F.col(c).cast("double").alias(c) for c in (*features, label)])
    usable = usable.dropna(subset=[*features, label])
    try:
        if len(features) == 1:
            sums = usable.agg(moments(features[0], label).alias("m")).select("m.*").first()
            points, num_rows = _two_points(sums), sums["n"]
            pipeline = training_pipeline(features, label).fit(rows.sparkSession.createDataFrame(points, [features[0], label]))
            slope = float(pipeline.stages[-1].coefficients[0])
            error = max(0.0, sums["yy"] - 2 * slope * sums["xy"] + slope * slope * sums["xx"])
            rmse, r2 = math.sqrt(error / num_rows), 1 - error / sums["yy"] if sums["yy"] else math.nan
        else:
            pipeline = training_pipeline(features, label).fit(usable)
            summary = pipeline.stages[-1].summary
            num_rows = int(summary.numInstances)
            rmse, r2 = float(summary.rootMeanSquaredError), float(summary.r2)
    except Exception as exc:
        raise ModelError(f"cannot fit {name}: {exc}") from exc
    return FitResult(pipeline=pipeline,
                     model=LinearModel.from_pipeline(pipeline, name=name, label_name=label),
                     num_rows=num_rows, rmse=rmse, r2=r2)


def _two_points(sums: Row) -> list[tuple[float, float]]:
    """Two points with the mean and the least-squares line of all rows that went into the sums."""
    if not sums["n"]:
        raise ModelError("no row has every feature and the label")
    wide = sums["max_x"] > sums["min_x"]
    dx = math.sqrt(sums["xx"] / sums["n"]) if wide else 0.0
    dy = sums["xy"] / sums["xx"] * dx if wide else 0.0
    return [(sums["mean_x"] + sign * dx, sums["mean_y"] + sign * dy) for sign in (-1, 1)]


# A model location is a folder of versions; each store adds one and the newest
# is the one served, so storing never deletes what is already there.
_VERSION_PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored_versions(spark: SparkSession, location: str) -> list[str]:
    """Paths of the versions stored at ``location``, oldest first."""
    hadoop_path, fs = _fs(spark, location)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)
             if status.isDirectory()]
    return [f"{location.rstrip('/')}/{n}" for n in sorted(names) if n.startswith(_VERSION_PREFIX)]


def save_model(pipeline: PipelineModel, location: str) -> str:
    """Store ``pipeline`` as the newest version at ``location``; return its path.

    Loading the location from then on serves this model: it replaces what was
    served before without deleting the older versions' files.
    """
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{location.rstrip('/')}/{_VERSION_PREFIX}{stamp}"
    pipeline.write().save(path)
    return path


def load_model(location: str, name: str = FARE_MODEL, spark: SparkSession | None = None
               ) -> tuple[PipelineModel, LinearModel]:
    """Load the newest version stored at ``location``."""
    spark = spark or SparkSession.getActiveSession()
    versions = stored_versions(spark, location)
    if not versions:
        raise ModelError(f"no model is stored at {location}")
    pipeline = PipelineModel.load(versions[-1])
    return pipeline, LinearModel.from_pipeline(pipeline, name=name)


def model_exists(spark: SparkSession, location: str) -> bool:
    """Whether anything is stored at ``location``, asked of the cluster's file system."""
    hadoop_path, fs = _fs(spark, location)
    return bool(fs.exists(hadoop_path))


def train_or_reuse(spark: SparkSession, location: str, train, name: str = FARE_MODEL
                   ) -> tuple[LinearModel, FitResult | None]:
    """Load the model stored at ``location``; fit and store one only if none is there.

    ``train`` is a no-argument callable returning a ``FitResult``. A location
    that exists but holds no loadable model is an error, never a reason to
    store over it.
    """
    if model_exists(spark, location):
        try:
            return load_model(location, name, spark)[1], None
        except Exception as exc:
            raise ModelError(f"{location} exists but holds no loadable model: {exc}") from exc
    result = train()
    save_model(result.pipeline, location)
    return result.model, result


REPORT_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])


def report_frame(spark: SparkSession, results: list[FitResult]) -> DataFrame:
    """One row per fitted model: size, coefficients, intercept, RMSE and R²."""
    rows = [(r.model.name, r.num_rows, [float(w) for w in r.model.coefficients],
             float(r.model.intercept), float(r.rmse), float(r.r2)) for r in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# --- models stored as rows of a table (model_name, version, coefficients, ...) ---

def newest_versions(models: DataFrame) -> DataFrame:
    """The highest version of each model name."""
    newest = F.max_by(F.struct(*[c for c in models.columns if c != "model_name"]), "version")
    return models.groupBy("model_name").agg(newest.alias("m")).select("model_name", "m.*")


def _from_row(row) -> LinearModel:
    return LinearModel(feature_names=tuple(row["feature_names"]),
                       coefficients=tuple(float(w) for w in row["coefficients"]),
                       intercept=float(row["intercept"]), label_name=row["label_name"],
                       name=row["model_name"], version=int(row["version"]))


def newest_model(models: DataFrame, name: str) -> LinearModel:
    """The newest stored version of one model, brought to the driver (one row)."""
    rows = (models.where(F.col("model_name") == name)
            .orderBy(F.col("version").desc()).limit(1).collect())
    if not rows:
        raise ModelError(f"no stored model named {name}")
    return _from_row(rows[0])


def add_version(models: DataFrame, path: str, model: LinearModel) -> None:
    """Add a version to the table of stored models at ``path``; ``models`` is what the table holds."""
    last = models.agg(F.max("model_id")).first()[0] or 0
    row = (last + 1, model.name, model.version, list(model.feature_names), model.label_name, list(model.coefficients), model.intercept)
    added = models.sparkSession.createDataFrame([row], "model_id bigint, model_name string, version int, feature_names array<string>, label_name string, "
                                                "coefficients array<double>, intercept double").withColumn("trained_at", F.current_timestamp())
    added.select(*(F.col(f.name).cast(f.dataType) for f in models.schema)).write.mode("append").parquet(path)
