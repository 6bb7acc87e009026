"""Apply a linear model: predicted fare and absolute deviation (the anomaly score)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.operators.models import LinearModel
from faresight.operators.windows import with_time_features

# How the failure of a strict feature check begins.
MISSING_FEATURE = "a row has no usable value for the feature(s)"


def deviation(actual: Column | str, predicted: Column | str) -> Column:
    """|actual - predicted|; NULL when the actual value is NULL. No threshold."""
    actual = F.col(actual) if isinstance(actual, str) else actual
    predicted = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.abs(actual - predicted)


def usable_features(model: LinearModel) -> Column:
    cond = F.lit(True)
    for name in model.feature_names:
        cond = cond & F.col(name).isNotNull()
    return cond


def score(rows: DataFrame, model: LinearModel, prediction: str = "predicted_fare",
          deviation_col: str | None = "deviation", handle_invalid: str = "skip") -> DataFrame:
    """Append the model's prediction (and deviation from its label).

    ``handle_invalid`` says what happens to a row with a NULL feature:
    ``skip`` sets it aside (drops it here; see the quarantine jobs for the rest),
    ``error`` fails the job (and a streaming query's micro-batch) on it.
    """
    predicted = model.prediction()
    if handle_invalid == "skip":
        rows = rows.where(usable_features(model))
    elif handle_invalid == "error":
        missing = ", ".join(model.feature_names)
        predicted = F.when(~usable_features(model), F.raise_error(
            F.lit(f"{MISSING_FEATURE} {missing}"))).otherwise(predicted)
    else:
        raise ValueError("handle_invalid must be 'skip' or 'error'")
    out = rows.withColumn(prediction, predicted)
    if deviation_col:
        out = out.withColumn(deviation_col, deviation(model.label_name, prediction))
    return out


def feature_vector(model_features: tuple[str, ...]) -> Column:
    """The feature values as an array of doubles, in the model's feature order."""
    return F.array(*[F.col(c).cast("double") for c in model_features])


def score_windows(windows: DataFrame, model: LinearModel) -> DataFrame:
    """Append the trend model's expected mean fare at each window's start."""
    featured = with_time_features(windows)
    return featured.select("window_start", "window_end", "avg_fare",
                           model.prediction().alias("predicted_next_avg_fare"))
