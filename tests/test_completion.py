"""Complete daily temperatures: which days they hold, how good the estimates are, and what they are made from."""

import datetime as dt

import pytest

from galecast.operators import completion

SCHEMA = "postal_code string, date date, temperature_avg double"


def estimates(spark, rows) -> dict:
    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(n)
    latest = spark.createDataFrame([(code, day(n), t) for code, n, t in rows], SCHEMA)
    points = spark.createDataFrame([("a", 40.0, -100.0), ("b", 40.1, -100.1), ("c", 10.0, 20.0)], "postal_code string, latitude double, longitude double")
    days = completion.usual_temperatures(completion.complete_days(latest)).checkpoint()
    return {(r.postal_code, (r.date - day(0)).days): r.estimated_temperature for r in completion.estimate_temperatures(days, points).collect()}


def test_a_days_own_reading_never_enters_its_estimate(spark):
    rows = [(code, n, 50.1 + n * 1.7 + k) for k, code in enumerate("abc") for n in range(6)]
    before = estimates(spark, rows)
    after = estimates(spark, [(c, n, 1e6 / 7 if (c, n) == ("a", 3) else t) for c, n, t in rows])
    assert before["a", 3] == after["a", 3] and before["b", 3] != after["b", 3]


def test_places_with_few_readings(spark):
    found = estimates(spark, [("a", 0, 40.0), ("b", 0, None), ("b", 1, -999.0), ("c", 5, None), ("d", 2, 60.0)])
    assert found == {("a", 0): 60.0, ("b", 0): 40.0, ("b", 1): 50.0, ("c", 5): 50.0, ("d", 2): 40.0}
    assert estimates(spark, [("a", 0, 40.0), ("a", 2, None)]) == {("a", 0): None, ("a", 1): 40.0, ("a", 2): 40.0}
    assert estimates(spark, [("a", 0, None)]) == {("a", 0): None}
