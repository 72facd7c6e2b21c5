"""Roll-ups and dashboard figures over typed weather rows.

Every aggregate here is a plain `groupBy().agg()` so Spark plans a partial (map-side) aggregation before
the shuffle: the data that crosses the network is one partial row per group per task, whatever the skew
of the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.text import month_of, rounded_mean


def monthly_averages(clean: DataFrame) -> DataFrame:
    """Unrounded means per station and month number (years merged)."""
    return clean.groupBy("station_code", month_of("date").alias("month")).agg(
        F.avg("temperature_avg").alias("avg_temperature"),
        F.avg("wind_speed_avg").alias("avg_wind_speed"),
        F.avg("rain_lwe_total").alias("avg_rain_lwe"),
    )


def summary_kpis(typed: DataFrame) -> DataFrame:
    """One row of headline figures: rows, exact distinct postal codes and one-decimal means."""
    return typed.agg(
        F.count(F.lit(1)).alias("total_observations"),
        F.count_distinct("postal_code").alias("unique_locations"),
        rounded_mean("temperature_avg").alias("avg_temp"),
        rounded_mean("precipitation_probability").alias("avg_precip_prob"),
        rounded_mean("humidity_relative_avg").alias("avg_humidity"),
        rounded_mean("wind_speed_avg").alias("avg_wind"),
    )


def daily_trends(typed: DataFrame) -> DataFrame:
    """One-decimal means per date, ascending; highs and lows are means, not extremes."""
    return (
        typed.groupBy("date")
        .agg(
            rounded_mean("temperature_avg").alias("avg_temp"),
            rounded_mean("temperature_max").alias("avg_high"),
            rounded_mean("temperature_min").alias("avg_low"),
            rounded_mean("precipitation_probability").alias("avg_precip_prob"),
            rounded_mean("humidity_relative_avg").alias("avg_humidity"),
            rounded_mean("wind_speed_avg").alias("avg_wind_speed"),
        )
        .orderBy(F.col("date").asc_nulls_first())
    )


def latest_date_rows(typed: DataFrame) -> DataFrame:
    """Rows on the table-wide latest date, found by a scalar subquery inside the plan."""
    latest = typed.agg(F.max("date")).scalar()
    return typed.filter(F.col("date") == latest)


def temperature_grid(typed: DataFrame, min_count: int = 20) -> DataFrame:
    """Latest-day means per whole-degree cell, keeping cells with more than `min_count` rows."""
    day = latest_date_rows(typed)
    # Adding 0.0 turns a rounded -0.0 into 0.0 so the two fall into one cell.
    lat = (F.round("latitude", 0) + F.lit(0.0)).alias("latitude")
    lon = (F.round("longitude", 0) + F.lit(0.0)).alias("longitude")
    return (
        day.groupBy(lat, lon)
        .agg(
            rounded_mean("temperature_avg").alias("avg_temp"),
            rounded_mean("precipitation_probability").alias("avg_precip_prob"),
            F.count(F.lit(1)).alias("obs_count"),
        )
        .filter(F.col("obs_count") > min_count)
        .orderBy(F.col("obs_count").desc(), "latitude", "longitude")
    )


def top_conditions(typed: DataFrame, k: int = 8) -> DataFrame:
    """The k most frequent non-null short phrases; ties broken by phrase."""
    return (
        typed.filter(F.col("phrase_short").isNotNull())
        .groupBy(F.col("phrase_short").alias("weather_condition"))
        .agg(F.count(F.lit(1)).alias("observation_count"))
        .orderBy(F.col("observation_count").desc(), F.col("weather_condition").asc())
        .limit(k)
    )


GRAIN_UNITS = {"day": None, "week": "week", "month": "month", "quarter": "quarter", "year": "year"}


def metric_by_grains(
    typed: DataFrame,
    measure: str = "temperature_avg",
    name: str = "avg_temperature",
    grains=("day", "week", "month"),
) -> DataFrame:
    """One measure defined once and answered by several calendar grains (weeks start on Monday).

    All grains come from one scan: each row is expanded to one period start per grain and the result is
    aggregated once, so adding a grain adds rows, not jobs.
    """
    dated = typed.filter(F.col("date").isNotNull()).select("date", measure)
    periods = []
    for grain in grains:
        unit = GRAIN_UNITS[grain]
        start = F.col("date") if unit is None else F.to_date(F.date_trunc(unit, "date"))
        periods.append(F.struct(F.lit(grain).alias("grain"), start.alias("period_start")))
    return (
        dated.select(F.inline(F.array(*periods)), measure)
        .groupBy("grain", "period_start")
        .agg(F.avg(measure).alias(name), F.count(F.lit(1)).alias("observations"))
    )


def coverage_gaps(typed: DataFrame) -> DataFrame:
    """Per postal code: first and last date, days present and calendar days missing in between."""
    return (
        typed.filter(F.col("postal_code").isNotNull() & F.col("date").isNotNull())
        .groupBy("postal_code")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("days_present"),
        )
        .withColumn(
            "days_missing",
            (F.datediff("last_date", "first_date") + 1).cast("bigint") - F.col("days_present"),
        )
    )


def late_landings(typed_with_landing: DataFrame) -> DataFrame:
    """Per landed file: rows, date span, arrival time and whole hours from first date to arrival."""
    agg = typed_with_landing.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("landed_at").alias("landed_at"),
    )
    # Midnight UTC of the first date, in epoch seconds, whatever the session time zone.
    seconds = F.unix_seconds("landed_at") - F.unix_date("first_date").cast("bigint") * F.lit(86400)
    return agg.withColumn("delay_hours", F.floor(seconds / F.lit(3600)).cast("bigint"))


def approx_unique_locations(typed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct postal codes."""
    return typed.agg(
        F.approx_count_distinct("postal_code", rsd=relative_error).cast("double").alias("unique_locations_estimate")
    )


def approx_monthly_quantiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of mean temperature per calendar month.

    `percentile_approx` keeps a bounded sketch per group; its rank error is at most 1/accuracy of n.
    """
    month_start = F.to_date(F.date_trunc("month", "date"))
    q = F.percentile_approx("temperature_avg", [0.5, 0.9], accuracy)
    return (
        typed.filter(F.col("date").isNotNull() & F.col("temperature_avg").isNotNull())
        .groupBy(month_start.alias("month_start"))
        .agg(F.count(F.lit(1)).alias("observations"), q.alias("q"))
        .select("month_start", "observations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
