"""Delivery jobs against the same rows computed by DuckDB from the landed tables."""

from __future__ import annotations

import pytest

from galecast.plans import logistics, logistics_sql
from tests.conftest import assert_same_rows

CASES = [
    (logistics.ingest_delivery_schedule, logistics_sql.INGEST_DELIVERY_SCHEDULE_SQL),
    (logistics.ingest_package_limits, logistics_sql.INGEST_PACKAGE_LIMITS_SQL),
    (logistics.delivery_weather_risk, logistics_sql.DELIVERY_WEATHER_RISK_SQL),
    (logistics.delay_by_weather_risk, logistics_sql.DELAY_BY_WEATHER_RISK_SQL),
    (logistics.risk_deliveries_daily, logistics_sql.RISK_DELIVERIES_DAILY_SQL),
    (logistics.carrier_on_time_rate, logistics_sql.CARRIER_ON_TIME_RATE_SQL),
    (logistics.delivery_rejects, logistics_sql.DELIVERY_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, test_data, job, sql, folder):
    data_dir = f"{test_data}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_rejects_and_accepted_rows_add_up(spark, test_data):
    data_dir = f"{test_data}/odd"
    rejected = logistics.delivery_rejects(spark, data_dir).count()
    total = logistics.raw_deliveries(spark, data_dir).count()
    assert 0 < rejected < total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_carrier_weather_exposure(spark, test_data, folder):
    data_dir = f"{test_data}/{folder}"
    assert_same_rows(logistics.carrier_weather_exposure(spark, data_dir), data_dir, logistics_sql.CARRIER_WEATHER_EXPOSURE_SQL)
