"""Forecasts one day ahead: which days, from what, and how good."""

import datetime as dt

import pytest

from galecast.operators import forecast


def test_a_forecast_knows_earlier_days_only(spark):
    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(n)
    rows = [("1", day(n), t) for n, t in enumerate([10.0, 20.0, -999.0, None, 40.0, 50.0])]
    found = forecast.day_ahead_rows(spark.createDataFrame(rows, "postal_code string, date date, temperature_avg double")).orderBy("date")
    got = [(r.date, r.last_day, r.mean_3, r.mean_so_far, r.actual_temperature) for r in found.collect()]
    assert got == [(day(1), 10.0, 10.0, 10.0, 20.0), (day(2), 20.0, 15.0, 15.0, None), (day(5), 40.0, 40.0, 70.0 / 3, 50.0), (day(6), 50.0, 45.0, 30.0, None)]
    early = forecast.forecast_temperature(found, day(0))
    assert [r.predicted_temperature for r in early.orderBy("date").collect()] == [10.0, 20.0, 40.0, 50.0]
    assert forecast.forecast_errors(early.limit(0)).first().days == 0
