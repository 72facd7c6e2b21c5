"""Typing of landed rows into curated tables.

Raw rows keep every value as text. Typing is one `select` of parse expressions: numbers and dates that do
not parse become null, text columns are copied unchanged (no trimming, case change or empty-to-null), and
no row is ever dropped, so the typed table always has the input's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.parsing import date_sql, number_sql, parse_date, parse_number, quote_name

# Weather source columns that stay text after typing; `date` becomes a date and every other source
# column is a number (measures, coordinates and the numeric phrase and icon codes).
WEATHER_TEXT_COLUMNS = (
    "postal_code",
    "country_code",
    "station_code",
    "day_flag",
    "forecast_init_datetime",
    "phrase_short",
    "phrase_long",
    "enhanced_phrase_code_short",
    "enhanced_phrase_code_long",
    "has_ice",
    "has_precipitation",
    "has_rain",
    "has_snow",
    "precipitation_type_desc_predominant",
    "snow_type_desc_predominant",
)
WEATHER_DATE_COLUMNS = ("date",)

# Columns the landing process adds to each raw weather row.
LANDING_COLUMNS = ("source_file", "landed_at")

# The projection of the typed weather table that most reports read.
WEATHER_VIEW_COLUMNS = (
    "postal_code",
    "country_code",
    "latitude",
    "longitude",
    "station_code",
    "date",
    "phrase_short",
    "phrase_long",
    "temperature_avg",
    "temperature_max",
    "temperature_min",
    "precipitation_probability",
    "rain_lwe_total",
    "wind_speed_avg",
)

# Delivery export columns typed as dates and as numbers; the rest stay text.
DELIVERY_DATE_COLUMNS = ("ship_date", "expected_delivery_date", "actual_delivery_date")
DELIVERY_NUMBER_COLUMNS = ("weight_kg",)
DELIVERY_COLUMNS = (
    "delivery_id",
    "origin_postal_code",
    "destination_postal_code",
    "ship_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "package_type",
    "weight_kg",
    "priority",
    "status",
    "carrier",
    "customer_name",
)

# Package weather limits: seven numeric thresholds per package type.
LIMIT_NUMBER_COLUMNS = (
    "max_temperature",
    "min_temperature",
    "max_wind_gust",
    "max_precipitation_probability",
    "max_snow_probability",
    "max_ice_probability",
    "humidity_relative_max",
)
LIMIT_COLUMNS = ("package_type", *LIMIT_NUMBER_COLUMNS, "sensitivity_notes")


def weather_source_columns(raw: DataFrame) -> list[str]:
    """The raw weather source columns in landed order, without the landing columns."""
    return [c for c in raw.columns if c.lower() not in LANDING_COLUMNS]


def weather_column_type(name: str) -> str:
    """'string', 'date' or 'double' for a (lower-case) weather column name."""
    if name in WEATHER_TEXT_COLUMNS:
        return "string"
    if name in WEATHER_DATE_COLUMNS:
        return "date"
    return "double"


def typed_value_sql(raw: DataFrame, name: str) -> str:
    """SQL text of one typed raw weather column's value (by lower-case name), without a name."""
    src = quote_name({c.lower(): c for c in raw.columns}[name])
    kind = "string" if name in LANDING_COLUMNS else weather_column_type(name)
    if kind == "date":
        return date_sql(src)
    if kind == "double":
        return number_sql(src)
    return src


def typed_column_sql(raw: DataFrame, name: str) -> str:
    """SQL text that types one raw weather column (by lower-case name) and names it in lower case."""
    src = quote_name({c.lower(): c for c in raw.columns}[name])
    kind = "string" if name in LANDING_COLUMNS else weather_column_type(name)
    if kind == "date":
        expr = date_sql(src)
    elif kind == "double":
        expr = number_sql(src)
    else:
        expr = src
    return f"{expr} AS {quote_name(name)}"


def typed_columns(raw: DataFrame, names) -> DataFrame:
    """Type only the named raw weather columns (lower case), so the scan reads just those columns.

    The projection is handed to Spark as SQL text in one call, which keeps plan building cheap for
    tables with many columns.
    """
    return raw.selectExpr(*[typed_column_sql(raw, n) for n in names])


def typed_weather(raw: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Type every raw weather column; bad cells become null and every row stays."""
    names = [c.lower() for c in weather_source_columns(raw)]
    if keep_landing:
        names += [c for c in LANDING_COLUMNS if c in raw.columns]
    return typed_columns(raw, names)


def weather_view(raw: DataFrame, extra=()) -> DataFrame:
    """The 14 commonly read typed columns, plus any `extra` columns (landing columns unchanged)."""
    return typed_columns(raw, [*WEATHER_VIEW_COLUMNS, *extra])


def typed_deliveries(raw: DataFrame, keep_exported_at: bool = False, extra=()) -> DataFrame:
    """Type the delivery export: three dates and the weight; other text is copied unchanged.

    `extra` names further raw columns carried through as they are.
    """
    cols = []
    for name in DELIVERY_COLUMNS:
        if name in DELIVERY_DATE_COLUMNS:
            cols.append(parse_date(name).alias(name))
        elif name in DELIVERY_NUMBER_COLUMNS:
            cols.append(parse_number(name).alias(name))
        else:
            cols.append(F.col(name))
    if keep_exported_at:
        cols.append(F.col("exported_at"))
    cols += [F.col(c) for c in extra]
    return raw.select(*cols)


def typed_limits(raw: DataFrame) -> DataFrame:
    """Type the package weather limits; unreadable thresholds become null."""
    return raw.select(
        *[parse_number(c).alias(c) if c in LIMIT_NUMBER_COLUMNS else F.col(c) for c in LIMIT_COLUMNS]
    )
