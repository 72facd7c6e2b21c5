"""Tables under fixed names: replaced by later runs, merged month by month, never losing files."""

import datetime as dt

import pytest

from galecast.operators.typing import LANDING_COLUMNS, WEATHER_VIEW_COLUMNS
from galecast.plans import weather
from galecast.tables.named import Merged, merge_latest_by_month, new_monthly_table, replace_table

SCHEMA = "postal_code string, date date, landed_at int, temperature double"
COLUMNS = [*WEATHER_VIEW_COLUMNS, *LANDING_COLUMNS]
KEYS, ORDER = ["postal_code", "date"], ["landed_at"]


def rows(spark, *given):
    return spark.createDataFrame([(code, dt.date.fromisoformat(day), at, t) for code, day, at, t in given], SCHEMA)


def held(spark, name):
    return sorted((r.postal_code, str(r.date), r.temperature) for r in spark.table(name).collect())


def test_a_second_write_replaces_the_first(spark):
    first = replace_table(spark.range(5), "replaced_rows")
    assert replace_table(spark.range(3), "replaced_rows").count() == 3 == spark.table("replaced_rows").count()
    assert first.count() == 5, "readers keep the files they started with"
    assert replace_table(spark.range(2).selectExpr("id", "'x' AS more"), "replaced_rows").columns == ["id", "more"]
    assert replace_table(spark.range(0), "replaced_rows").count() == 0
    spark.range(1).write.saveAsTable("owned_by_catalog")
    with pytest.raises(ValueError, match="MANAGED"):
        replace_table(spark.range(3), "owned_by_catalog")


def test_arrivals_merge_in_turn(spark):
    first = rows(spark, ("1", "2023-01-31", 1, 10.0), ("1", "2023-02-01", 1, 11.0), ("2", "2023-01-05", 1, 12.0))
    new_monthly_table(first, "merged_days")
    assert merge_latest_by_month(first, "merged_days", KEYS, ORDER) == Merged(3, 0)
    spark.sql("CREATE OR REPLACE VIEW merged_days_seen AS SELECT count(*) AS n, sum(temperature) AS total FROM merged_days")
    january = {f for f in spark.table("merged_days").where("month_start = '2023-01-01'").inputFiles()}
    second = rows(spark, ("1", "2023-02-01", 2, 21.0), ("3", "2023-02-09", 2, 22.0))
    assert merge_latest_by_month(second, "merged_days", KEYS, ORDER) == Merged(1, 1)
    assert tuple(spark.table("merged_days_seen").first()) == (4, 10.0 + 21.0 + 12.0 + 22.0)
    assert january == {f for f in spark.table("merged_days").where("month_start = '2023-01-01'").inputFiles()}, "only touched months are rewritten"
    before = held(spark, "merged_days")
    for again in (second, first, rows(spark)):
        merge_latest_by_month(again, "merged_days", KEYS, ORDER)
        assert held(spark, "merged_days") == before
    assert merge_latest_by_month(rows(spark, ("1", "2023-02-01", 0, 0.0)), "merged_days", KEYS, ORDER) == Merged(0, 1)
    assert held(spark, "merged_days") == before, "an older version changes nothing"


def test_filter_over_a_named_table(spark, sf_tiny):
    weather.ingest_postal_daily(spark, sf_tiny)
    stored = weather.filter_by_station(spark, sf_tiny, "NQI", table=weather.WEATHER_TABLE)
    assert sorted(map(str, stored.collect())) == sorted(map(str, weather.filter_by_station(spark, sf_tiny).collect()))
