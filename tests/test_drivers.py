from faresight.plans.drivers import shifts
from tests.rows import at


def test_a_shift_ends_with_a_break_of_more_than_eight_hours(spark):
    rides = spark.createDataFrame([(1, at("00:00:00"), 1.0, None), (1, at("08:00:00"), 2.0, None), (1, at("16:00:01"), None, 3.0), (2, at("08:00:00"), None, None)],
                                  "driver_id int, event_time timestamp, distance_km double, fare_amount double")
    found = sorted(tuple(r) for r in shifts(rides).collect())
    assert found == [(1, at("00:00:00"), at("08:00:00"), 2, 3.0, None), (1, at("16:00:01"), at("16:00:01"), 1, None, 3.0), (2, at("08:00:00"), at("08:00:00"), 1, None, None)]
