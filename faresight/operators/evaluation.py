"""Quality of predictions against actual values, in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_quality(scored: DataFrame, label: str, prediction: str,
                       count_name: str = "num_rows", with_mean_deviation: bool = True) -> DataFrame:
    """One row: row count, RMSE, R² (about the label's own mean) and mean |error|.

    Rows with a NULL label or prediction are not counted. Every figure comes from
    map-side partial aggregates, so the shuffle is one row per partition.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    agg = rows.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(err * err).alias("sse"),
                   F.var_pop(label).alias("var_y"),
                   F.avg(F.abs(err)).alias("mae"))
    n = F.col("n")
    cols = [n.cast("long").alias(count_name),
            F.sqrt(F.try_divide(F.col("sse"), n)).alias("rmse"),
            F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("sse") / (F.col("var_y") * n))
             .when(n > 0, F.lit(float("nan"))).alias("r2")]
    if with_mean_deviation:
        cols.append(F.col("mae").alias("mean_deviation"))
    return agg.select(*cols)
