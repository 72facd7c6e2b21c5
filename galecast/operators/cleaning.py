"""Cleaning of typed weather rows before the monthly roll-up, with the removed rows kept for logging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns the monthly roll-up keeps before dropping incomplete rows.
MONTHLY_INPUT_COLUMNS = (
    "latitude",
    "longitude",
    "station_code",
    "date",
    "phrase_long",
    "temperature_avg",
    "wind_speed_avg",
    "rain_lwe_total",
)

# Stations known to report bad data, removed from the curated monthly table.
EXCLUDED_STATIONS = ("NYCG",)


def select_columns(df: DataFrame, cols=MONTHLY_INPUT_COLUMNS) -> DataFrame:
    """Keep the columns the monthly roll-up works on."""
    return df.select(*cols)


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def incomplete_condition(df: DataFrame, subset=None):
    """True for rows with a null (or NaN) in any of `subset` (all columns when None)."""
    cols = list(subset or df.columns)
    return reduce(lambda a, b: a | b, [_missing(df, c) for c in cols])


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows with any null or NaN, like `dropna`; an empty text is not missing."""
    return df.filter(~incomplete_condition(df, subset))


def exclude_stations(df: DataFrame, codes=EXCLUDED_STATIONS) -> DataFrame:
    """Remove rows of listed stations (exact text); rows with a null station go too."""
    return df.filter(~F.col("station_code").isin(*codes))


def rejected_rows(df: DataFrame, codes=EXCLUDED_STATIONS) -> DataFrame:
    """The rows `drop_incomplete` and `exclude_stations` remove, with the first reason that applies."""
    reason = (
        F.when(incomplete_condition(df), F.lit("null_value"))
        .when(F.col("station_code").isin(*codes), F.lit("excluded_station"))
    )
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def clean_for_monthly(typed: DataFrame, codes=EXCLUDED_STATIONS) -> DataFrame:
    """Select the eight monthly columns, drop incomplete rows, then drop excluded stations."""
    return exclude_stations(drop_incomplete(select_columns(typed)), codes)
