"""Profiling and quality jobs: checked against DuckDB, brute force and their stated error bounds."""

from __future__ import annotations

import pytest

from galecast.operators import profiling
from galecast.plans import quality, quality_sql
from tests.conftest import assert_same_rows, duckdb_rows

PROFILED = {
    "postal_code": "string",
    "station_code": "string",
    "date": "date",
    "latitude": "double",
    "temperature_avg": "double",
    "wind_speed_avg": "double",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, test_data, folder):
    data_dir = f"{test_data}/{folder}"
    prof = quality.profile_table(spark, data_dir)
    assert prof.count() == 83
    subset = prof.filter(prof.column_name.isin(*PROFILED))
    assert_same_rows(subset, data_dir, quality_sql.profile_columns_sql(PROFILED))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cell_quality_matches_sql(spark, test_data, folder):
    data_dir = f"{test_data}/{folder}"
    report = quality.weather_cell_quality(spark, data_dir)
    assert report.count() == 68
    assert report.filter("null_cells + blank_cells + invalid_cells + valid_cells != total_rows").count() == 0
    cols = {"date": "date", "temperature_avg": "double", "latitude": "double", "wind_gust_max": "double"}
    assert_same_rows(report.filter(report.column_name.isin(*cols)), data_dir, quality_sql.cell_quality_sql(cols))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_conditions_within_bounds(spark, test_data, folder):
    data_dir = f"{test_data}/{folder}"
    got = {r["weather_condition"]: r["estimated_count"] for r in quality.approx_top_conditions(spark, data_dir).collect()}
    _, exact_rows = duckdb_rows(data_dir, quality_sql.TOP_CONDITIONS_EXACT_SQL)
    exact = dict(exact_rows)
    n = sum(exact.values())
    eighth = sorted(exact.values(), reverse=True)[min(7, len(exact) - 1)]
    assert len(got) == min(8, len(exact))
    for value, est in got.items():
        assert exact[value] >= eighth - 0.001 * n
        assert abs(est - exact[value]) <= 0.001 * n


def test_sketch_bound_with_tiny_capacity(spark):
    # Made-up skewed values: one value holds a third of the rows.
    rows = [("hot",)] * 3000 + [(f"v{i % 500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "v string").repartition(4)
    top = {r["value"]: r["estimated_count"] for r in profiling.approx_top_values(df, "v", 3, capacity=50).collect()}
    assert "hot" in top
    assert 3000 - 9000 / 51 <= top["hot"] <= 3000


def test_infer_types(spark):
    df = spark.createDataFrame(
        [("00501", "12.5", "2023-04-20", "7", "x"), ("10001", " 3 ", "2023-04-21", None, "1")],
        "code string, t string, d string, n string, s string",
    )
    out = profiling.infer_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "date", "bigint", "string"]


def test_approximate_profile_is_close(spark, test_data):
    from galecast.operators.typing import typed_weather
    from galecast.plans.weather import raw_weather

    typed = typed_weather(raw_weather(spark, f"{test_data}/sf0.01"))
    exact = {r["column_name"]: r for r in profiling.profile_table(typed).collect()}
    approx = {r["column_name"]: r for r in profiling.profile_table(typed, approximate=True).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        assert (a["row_count"], a["null_count"], a["min_number"], a["max_number"], a["min_text"], a["max_text"]) == (
            e["row_count"], e["null_count"], e["min_number"], e["max_number"], e["min_text"], e["max_text"])
        assert abs(a["distinct_count"] - e["distinct_count"]) <= max(2, 0.1 * e["distinct_count"])
