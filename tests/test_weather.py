"""Weather jobs against the same rows computed by DuckDB from the landed tables."""

from __future__ import annotations

import pytest

from galecast.plans import weather, weather_sql
from tests.conftest import assert_same_rows

CASES = [
    ("ingest_postal_daily", weather_sql.INGEST_POSTAL_DAILY_SQL),
    ("weather_date_range", weather_sql.WEATHER_DATE_RANGE_SQL),
    ("filter_by_station", weather_sql.FILTER_BY_STATION_SQL),
    ("latest_day_rows", weather_sql.LATEST_DAY_ROWS_SQL),
    ("my_station_rows", weather_sql.MY_STATION_ROWS_SQL),
    ("build_station_location", weather_sql.BUILD_STATION_LOCATION_SQL),
    ("build_daily_measurement", weather_sql.BUILD_DAILY_MEASUREMENT_SQL),
    ("curate_monthly_averages", weather_sql.CURATE_MONTHLY_AVERAGES_SQL),
    ("rejected_weather_rows", weather_sql.REJECTED_WEATHER_ROWS_SQL),
    ("monthly_avg_view", weather_sql.MONTHLY_AVG_VIEW_SQL),
    ("summary_kpis", weather_sql.SUMMARY_KPIS_SQL),
    ("daily_trends", weather_sql.DAILY_TRENDS_SQL),
    ("top_conditions", weather_sql.TOP_CONDITIONS_SQL),
    ("temperature_grid", weather_sql.TEMPERATURE_GRID_SQL),
    ("metric_view_temperature", weather_sql.METRIC_VIEW_TEMPERATURE_SQL),
    ("coverage_gaps", weather_sql.COVERAGE_GAPS_SQL),
    ("late_landings", weather_sql.LATE_LANDINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, test_data, name, sql, folder):
    data_dir = f"{test_data}/{folder}"
    assert_same_rows(getattr(weather, name)(spark, data_dir), data_dir, sql)


def test_monthly_view_sees_files_that_arrive_later(spark, test_data, tmp_path):
    raw = weather.raw_weather(spark, f"{test_data}/odd")
    folder = str(tmp_path / "postal_daily_raw.parquet")
    raw.limit(5).write.parquet(folder)
    weather.monthly_avg_view(spark, str(tmp_path), "late_view").collect()
    raw.limit(1).selectExpr("* EXCEPT (station_code)", "'NEW1' AS station_code").write.mode("append").parquet(folder)
    assert spark.table("late_view").where("station_code = 'NEW1'").count() == 1
