"""A fare line fitted on normal rides: rides far from the line are removed until none stands out."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.operators import models as M
from faresight.operators import moments as L
from faresight.session import checkpoint_root

# A ride further from the line than so many root mean squared errors is removed.
OUTLIER_ERRORS = 3.0

# Remaining rides are written anew after so many rounds, so that no round tests more lines than that.
ROUNDS_PER_WRITE = 8

ROUNDING = 1e-11
"""Relative size of differences that come from rounding alone."""


@dataclass(frozen=True)
class NormalFit:
    """The last round's fit, and the line and limit of every round before it."""

    fit: M.FitResult
    rmse: float
    removing: list[tuple[float, float, float]]
    num_outliers: int

    @property
    def num_rounds(self) -> int:
        return len(self.removing) + 1


def removed_in_round(lines: list[tuple[float, float, float]], x: str = "distance_km", y: str = "fare_amount") -> Column:
    """Number of the first line (slope, intercept, limit) from which a ride lies further than its limit, 0 if none."""
    if not lines:
        return F.lit(0).cast("long")
    known = F.array(*(F.struct(*(F.lit(float(v)).alias(n) for v, n in zip(line, ("slope", "intercept", "limit")))) for line in lines))
    return F.array_position(F.transform(known, lambda k: F.abs(F.col(y) - k["intercept"] - k["slope"] * F.col(x)) > k["limit"]), True)


def _line(rides: DataFrame) -> tuple[int, float, float, float, float]:
    """Number of rides, slope, intercept and rmse of their line, and the limit beyond which a ride stands out."""
    m = F.col("m")
    found = rides.agg(L.moments("distance_km", "fare_amount").alias("m")).select(
        m["n"].alias("n"), L.slope(m).alias("slope"), L.intercept(m).alias("intercept"), L.rmse(m, L.slope(m), L.intercept(m)).alias("rmse"),
        F.sqrt(m["yy"] / m["n"]).alias("spread"), F.greatest(F.abs(m["min_x"]), F.abs(m["max_x"])).alias("reach")).first()
    if not found["n"]:
        raise M.ModelError("no ride has a distance and a fare")
    slope, intercept, rmse = found["slope"], found["intercept"], found["rmse"]
    if rmse < 1e-5 * found["spread"]:  # too close to the line for sums of squares to tell
        error = F.col("fare_amount") - F.lit(intercept) - F.lit(slope) * F.col("distance_km")
        rmse = math.sqrt(rides.agg(F.avg(error * error)).first()[0])
    rounding = ROUNDING * (abs(intercept) + abs(slope) * found["reach"])
    return found["n"], slope, intercept, rmse, OUTLIER_ERRORS * rmse * (1 + ROUNDING) + rounding


def fit_normal_rides(rides: DataFrame) -> NormalFit:
    """Fit fare on distance, remove all rides that stand out, and repeat until a round removes none.

    Only the two numbers of each ride are kept for the rounds, in the checkpoint folder; each round is one
    pass of sums over them.
    """
    checkpoint_root(rides.sparkSession)
    kept = rides.select(*(F.col(c).cast("double").alias(c) for c in ("distance_km", "fare_amount"))).dropna().checkpoint()
    lines, written = [], 0
    first = before = None
    while True:
        left = kept.where(removed_in_round(lines[written:]) == 0)
        if len(lines) - written == ROUNDS_PER_WRITE:
            kept = left = left.checkpoint()
            written = len(lines)
        n, slope, intercept, rmse, limit = _line(left)
        first = first or n
        if n == before:  # the round before removed none
            return NormalFit(M.fit_linear(left, M.FARE_FEATURES, M.FARE_LABEL), rmse, lines[:-1], first - n)
        before = n
        lines.append((slope, intercept, limit))
