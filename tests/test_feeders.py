"""Feeder loads follow a meter that moves. The meters here are made up for the test."""

import datetime as dt

from feederlens.operators.register import feeder_hourly_load, registration_periods


def test_each_hour_counts_on_the_feeder_of_its_day(spark):
    day = dt.date
    meters = spark.createDataFrame(
        [("m1 ", day(2025, 3, 2), 1, "F1"), ("M1", day(2025, 3, 4), 2, "F2"), ("M1", day(2025, 3, 4), 3, "F3"), ("M2", None, 4, "F1")],
        "meter_code string, valid_from date, meter_id long, feeder_code string")
    hours = [(m, t, dt.datetime(2025, 3, 1 + t), 1.0) for m in ("M1", "M2") for t in range(5)]
    grid = spark.createDataFrame(hours, "meter string, t int, hour_ts timestamp_ntz, value double")
    got = {(r.t, r.feeder_code): (r.load_total, r.n_meters) for r in feeder_hourly_load(grid, registration_periods(meters)).collect()}
    one, two = (1.0, 1), (2.0, 2)
    assert got == {(0, None): one, (0, "F1"): one, (1, "F1"): two, (2, "F1"): two, (3, "F1"): one, (3, "F3"): one, (4, "F1"): one, (4, "F3"): one}
