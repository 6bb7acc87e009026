"""Models trained on normal rides only, and the choice of how the trend model sees the time of day (made-up rides)."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from faresight.operators import models as M
from faresight.operators.normal_rides import ROUNDS_PER_WRITE, fit_normal_rides, removed_in_round
from faresight.operators.scoring import score_windows
from faresight.plans.training import outlier_free_fare_model, select_trend_model
from tests.rows import DAY, HISTORY_SCHEMA


def expected_normal_fit(x, y):
    """Slope, intercept, rmse, rides left, and rounds, by numpy."""
    rounds = 0
    while True:
        rounds += 1
        slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum() if np.ptp(x) else 0.0
        error = y - y.mean() - slope * (x - x.mean())
        rmse = math.sqrt((error**2).mean())
        out = np.abs(error) > 3 * rmse * (1 + 1e-12) + 1e-9
        if not out.any():
            return slope, y.mean() - slope * x.mean(), rmse, len(x), rounds
        x, y = x[~out], y[~out]


def check_normal_fit(spark, x, y):
    found = fit_normal_rides(spark.createDataFrame([*zip(x, y), (None, 1.0), (1.0, None)], "distance_km double, fare_amount double"))
    slope, intercept, rmse, left, rounds = expected_normal_fit(np.array(x), np.array(y))
    assert (found.fit.num_rows, found.num_outliers, found.num_rounds) == (left, len(x) - left, rounds)
    assert (found.fit.model.coefficients[0], found.fit.model.intercept, found.rmse) == pytest.approx((slope, intercept, rmse), abs=1e-8)
    return found


def test_rides_are_removed_until_none_stands_out(spark):
    rng = random.Random(5)
    x = [rng.uniform(1, 20) for _ in range(2000)]
    # errors of many sizes, so that every round uncovers further ones
    found = check_normal_fit(spark, x, [3 + 2 * d + rng.choice((-1, 1)) * 10 ** rng.uniform(-4, 3) for d in x])
    assert found.num_rounds > ROUNDS_PER_WRITE + 1


@pytest.mark.parametrize("x, y", [
    ([2.0] * 10, [7.1] * 9 + [8.3]),  # the last ride lies at exactly three errors
    ([0.1 * k for k in range(1, 30)], [3.3 + 0.7 * 0.1 * k for k in range(1, 30)]),  # an exact line
    ([0.1 * k for k in range(1, 30)], [3.3 + 0.7 * 0.1 * k for k in range(1, 29)] + [900.0]),  # exact but for one ride
    ([4.0], [9.0]),
])
def test_exact_lines_and_ties_remove_no_ride(spark, x, y):
    check_normal_fit(spark, x, y)


def test_no_usable_ride_is_an_error(spark):
    with pytest.raises(M.ModelError):
        fit_normal_rides(spark.createDataFrame([(None, 1.0)], "distance_km double, fare_amount double"))


def test_removed_rides_and_the_model_are_stored(spark, scratch):
    rides = [(str(k), "1", f" {k} ", str(2 * k + k % 2), "") for k in range(1, 40)] + [("odd one", "1", "5", "5000", ""), ("unread", "1", "far", "3", "")]
    spark.createDataFrame(rides, HISTORY_SCHEMA).write.parquet(f"{scratch}/ride_history.parquet")
    row = outlier_free_fare_model(spark, scratch, f"{scratch}/model", f"{scratch}/removed").first()
    assert (row["num_rows"], row["num_outliers"], row["num_rounds"]) == (39, 1, 2)
    assert list(M.load_model(f"{scratch}/model", spark=spark)[1].coefficients) == row["coefficients"]
    removed = spark.read.parquet(f"{scratch}/removed").collect()
    assert [(r["trip_id"], r["removed_in_round"]) for r in removed] == [("odd one", 1)]
    assert spark.range(1).select(removed_in_round([])).first()[0] == 0


def made_up_history(spark, fare, days):
    rng = random.Random(3)
    times = [DAY + dt.timedelta(minutes=5 * k) for k in range(days * 288) if rng.random() < 0.4]
    return spark.createDataFrame([(str(k), "1", "1", repr(fare(t, rng)), str(t)) for k, t in enumerate(times)], HISTORY_SCHEMA), times


def expected_choice(windows):
    """Per encoding: weights (intercept first) and error on weeks left out, by numpy."""
    times, y = [t for t, _ in windows], np.array([f for _, f in windows])
    hour, minute = np.array([t.hour for t in times]), np.array([t.minute for t in times])
    a, b = 2 * np.pi * hour / 24, 2 * np.pi * minute / 60
    week = np.array([(t.date() - dt.timedelta(days=t.weekday())).toordinal() for t in times])
    out = {}
    for name, columns in {"plain": (hour, minute), "cyclical": (np.sin(a), np.cos(a), np.sin(b), np.cos(b))}.items():
        x = np.column_stack([np.ones(len(y)), *columns])
        errors = [y[week == w] - x[week == w] @ np.linalg.lstsq(x[week != w], y[week != w], rcond=None)[0] for w in np.unique(week)]
        out[name] = np.linalg.lstsq(x, y, rcond=None)[0], math.sqrt((np.concatenate(errors) ** 2).mean()) if len(errors) > 1 else None
    return out


@pytest.mark.parametrize("fare, days, chosen", [
    (lambda t, rng: 10 + 3 * math.cos(2 * math.pi * t.hour / 24) + rng.random(), 17, "cyclical"),
    (lambda t, rng: 10 + t.hour / 2 + rng.random(), 17, "plain"),
    (lambda t, rng: 12.3, 17, "plain"),
    (lambda t, rng: 10 + 3 * math.cos(2 * math.pi * t.hour / 24), 6, "plain"),  # one week: nothing to test on
])
def test_trend_encoding_is_chosen_on_weeks_left_out(spark, scratch, fare, days, chosen):
    history, times = made_up_history(spark, fare, days)
    rows = {r["encoding"]: r for r in select_trend_model(history, f"{scratch}/model").collect()}
    expected = expected_choice([(t, float(r["fare_amount"])) for t, r in zip(times, history.collect())])
    for name, (weights, error) in expected.items():
        assert [rows[name]["intercept"], *rows[name]["coefficients"]] == pytest.approx(list(weights), abs=1e-7)
        assert rows[name]["test_rmse"] == (None if error is None else pytest.approx(error, abs=1e-7))
        assert rows[name]["chosen"] is (name == chosen)
    # what is stored scores windows with the features it was trained on
    model = M.load_model(f"{scratch}/model", M.TREND_MODEL, spark)[1]
    window = spark.createDataFrame([(DAY + dt.timedelta(hours=6), DAY, 0.0)], "window_start timestamp, window_end timestamp, avg_fare double")
    x = [6, 0] if chosen == "plain" else [1, 0, 0, 1]
    weights = expected[chosen][0]
    assert score_windows(window, model).first()["predicted_next_avg_fare"] == pytest.approx(weights[0] + float(np.dot(weights[1:], x)), abs=1e-6)
