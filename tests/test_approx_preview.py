"""Approximate figures stay within their stated error; previews only show rows of the typed table."""

from __future__ import annotations

from collections import Counter

import pytest

from galecast.plans import weather, weather_sql
from tests.conftest import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_unique_locations_within_five_percent(spark, test_data, folder):
    data_dir = f"{test_data}/{folder}"
    est = weather.approx_unique_locations(spark, data_dir).collect()[0]["unique_locations_estimate"]
    _, rows = duckdb_rows(data_dir, weather_sql.SUMMARY_KPIS_SQL)
    exact = rows[0][1]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, test_data, folder):
    data_dir = f"{test_data}/{folder}"
    got = {r["month_start"]: r for r in weather.approx_temperature_quantiles(spark, data_dir).collect()}
    sql = f"""WITH {weather_sql.TYPED_WEATHER_SQL}
    SELECT CAST(date_trunc('month', date) AS DATE) AS m, list(temperature_avg ORDER BY temperature_avg) AS v
    FROM typed WHERE date IS NOT NULL AND temperature_avg IS NOT NULL GROUP BY 1"""
    _, rows = duckdb_rows(data_dir, sql)
    assert set(got) == {r[0] for r in rows}
    for month, values in rows:
        n = len(values)
        row = got[month]
        assert row["observations"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (month, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_preview_rows_come_from_the_table(spark, test_data):
    data_dir = f"{test_data}/odd"
    shown = weather.preview_rows(spark, data_dir, 10).collect()
    assert len(shown) == 10
    table = Counter(tuple(r) for r in weather.typed_view(spark, data_dir).collect())
    for row, times in Counter(tuple(r) for r in shown).items():
        assert table[row] >= times


def test_station_reporting_lag(spark, test_data):
    data_dir = f"{test_data}/odd"
    got = {r["station_code"]: r for r in weather.station_reporting_lag(spark, data_dir).collect()}
    sql = f"""WITH {weather_sql.TYPED_WEATHER_SQL}
    SELECT station_code, count(*) AS n, count(DISTINCT source_file) AS files,
           list((epoch(landed_at) - epoch(CAST(date AS TIMESTAMP))) / 3600.0 ORDER BY
                (epoch(landed_at) - epoch(CAST(date AS TIMESTAMP)))) FILTER (WHERE date IS NOT NULL) AS h
    FROM typed WHERE station_code IS NOT NULL GROUP BY 1"""
    _, rows = duckdb_rows(data_dir, sql)
    assert set(got) == {r[0] for r in rows}
    for code, n, n_files, hours in rows:
        row = got[code]
        assert (row["rows"], row["files"]) == (n, n_files)
        if hours:
            assert abs(row["max_delay_hours"] - hours[-1]) < 1e-6
            ranks = [i + 1 for i, v in enumerate(hours) if abs(v - row["median_delay_hours"]) < 1e-6]
            assert ranks and min(abs(r - 0.5 * len(hours)) for r in ranks) <= 0.01 * len(hours) + 1
