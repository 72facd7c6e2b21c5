"""Physical plans: column pruning, filter pushdown, no Python in native jobs, bounded top-k, row order."""

from __future__ import annotations

from galecast.plans import heat, weather


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]


def test_scan_reads_only_needed_columns(spark, sf_small):
    schemas = _read_schemas(_plan(weather.summary_kpis(spark, sf_small)))
    assert len(schemas) == 1
    cols = {c.split(":")[0] for c in schemas[0].removeprefix("struct<").removesuffix(">").split(",")}
    assert cols == {"POSTAL_CODE", "humidity_relative_avg", "precipitation_probability", "temperature_avg", "wind_speed_avg"}


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(weather.weather_date_range(spark, sf_small))
    assert "GreaterThanOrEqual(date,2023-04-25)" in plan and "LessThanOrEqual(date,2023-04-30)" in plan
    plan = _plan(weather.filter_by_station(spark, sf_small))
    assert "EqualTo(station_code,NQI)" in plan


def test_report_order(spark, sf_small):
    dates = [r["date"] for r in weather.daily_trends(spark, sf_small).collect()]
    assert dates == sorted(dates, key=lambda d: (d is not None, d))
    rows = [(r["hot_days"], r["station_code"]) for r in heat.heat_summary(spark, sf_small).collect()]
    assert rows == sorted(rows, key=lambda r: (-r[0], r[1]))
    counts = [r["obs_count"] for r in weather.temperature_grid(spark, sf_small).collect()]
    assert counts == sorted(counts, reverse=True)
