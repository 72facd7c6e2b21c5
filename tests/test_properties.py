"""Properties that must hold for any input, checked on generated rows."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from galecast.functions.parsing import DECIMAL_TEXT, parse_number
from galecast.operators import cleaning
from galecast.tables.merge import merge_upsert

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.tuples(st.sampled_from(["A", "B", "C", "NYCG"]), st.integers(1, 3))
values = st.one_of(st.none(), st.floats(-50, 120, allow_nan=False))


@SETTINGS
@given(
    target=st.dictionaries(keys, values, max_size=6),
    source=st.dictionaries(keys, values, max_size=6),
)
def test_upsert_twice_equals_once(spark, target, source):
    t = spark.createDataFrame([(k, m, v) for (k, m), v in target.items()], "k string, m int, x double")
    s = spark.createDataFrame([(k, m, v) for (k, m), v in source.items()], "k string, m int, x double")
    once = merge_upsert(t, s, ["k", "m"], ["x"])
    twice = merge_upsert(once, s, ["k", "m"], ["x"])
    got_once = sorted(map(tuple, once.collect()), key=str)
    assert got_once == sorted(map(tuple, twice.collect()), key=str)
    expected = {**target, **source}
    assert sorted(((k, m, v) for (k, m), v in expected.items()), key=str) == got_once


cells = st.one_of(st.none(), st.sampled_from(["", "x", "NYCG"]), st.floats(-10, 40, allow_nan=False).map(lambda v: round(v, 2)))


@SETTINGS
@given(rows=st.lists(st.tuples(cells, cells, st.sampled_from([None, "NYCG", "QHUB", "nycg"]), cells), max_size=12))
def test_kept_and_rejected_rows_add_up(spark, rows):
    data = [
        (
            r[0] if isinstance(r[0], float) else None,
            r[1] if isinstance(r[1], float) else 1.0,
            r[2],
            None if r[3] is None else "2023-04-20",
            "Rain" if r[3] != "" else "",
            r[0] if isinstance(r[0], float) else 50.0,
            2.0,
            0.0,
        )
        for r in rows
    ]
    schema = "latitude double, longitude double, station_code string, date string, phrase_long string, temperature_avg double, wind_speed_avg double, rain_lwe_total double"
    df = spark.createDataFrame(data, schema).withColumn("date", F.to_date("date"))
    kept = cleaning.clean_for_monthly(df).count()
    rejected = cleaning.rejected_rows(df).count()
    assert kept + rejected == len(data)


points = st.tuples(st.floats(-89.9, 89.9), st.floats(-180, 180))


texts = st.one_of(
    st.text(alphabet="0123456789.+- \t", max_size=8),
    st.sampled_from(["1e5", "NaN", "Infinity", "1d", "0x10", "1,250.0", "#VALUE!", " 12.5 ", "-999", ".5", "5."]),
)


@SETTINGS
@given(values=st.lists(texts, min_size=1, max_size=20))
def test_number_rule_accepts_exactly_plain_decimals(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r["n"] for r in df.select(parse_number("t").alias("n")).collect()]
    pattern = re.compile(DECIMAL_TEXT)
    for text, value in zip(values, got):
        if pattern.match(text):
            assert value is not None and math.isclose(value, float(text.strip()), rel_tol=0, abs_tol=0), text
        else:
            assert value is None, text


globe = st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=2, max_size=40)
