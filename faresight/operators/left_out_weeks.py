"""Test a linear model on each calendar week with a fit on all other weeks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_out_rmse(rows: DataFrame, features: tuple[str, ...], label: str, time: str = "window_start") -> float | None:
    """Root mean squared error over all rows, each predicted by the least-squares fit of the other weeks; None for under two weeks.

    Weeks begin on Monday. One pass gives each week's sums of products. The fit without a week follows from the sums
    of all weeks less its own, so no row is read once per week. ``rows`` has no NULL in features and label.
    """
    rows = rows.withColumn("week", F.date_trunc("week", time))
    terms = [F.lit(1.0), *(F.col(c).cast("double") for c in (*features, label))]
    size = len(terms)
    products = [F.sum(a * b) for a in terms for b in terms]
    weeks = rows.groupBy("week").agg(F.array(*products).alias("sums")).checkpoint()
    total = weeks.agg(F.count(F.lit(1)).alias("weeks"), F.array(*(F.sum(F.col("sums")[k]) for k in range(size * size))).alias("sums")).first()
    if total["weeks"] < 2:
        return None
    every = np.array(total["sums"])

    def fit_others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            others = [(every - own).reshape(size, size) for own in batch["sums"]]
            yield pd.DataFrame({"week": batch["week"], "weights": [np.linalg.lstsq(s[:-1, :-1], s[:-1, -1], rcond=1e-11)[0].tolist() for s in others]})

    fits = weeks.mapInPandas(fit_others, "week timestamp, weights array<double>")
    predicted = sum((F.col("weights")[k] * term for k, term in enumerate(terms[:-1])), F.lit(0.0))
    error = terms[-1] - predicted
    return rows.join(fits, "week").agg(F.sqrt(F.avg(error * error))).first()[0]
