"""Named weather jobs: typed ingest, dimension and fact tables, filters and dashboard figures.

Each job takes a session and the folder holding the landed tables, reads what it needs, and returns a
DataFrame. Jobs that curate a table write it as a new version under a fresh folder of the shared root
and return the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.functions.parsing import quote_name
from galecast.operators import aggregates as agg
from galecast.operators import cleaning, stations
from galecast.operators.typing import WEATHER_VIEW_COLUMNS, typed_column_sql, typed_columns, typed_weather, weather_view
from galecast.tables.catalog import filter_by_parameter
from galecast.tables.named import replace_table
from galecast.tables.snapshots import overwrite_table
from galecast.workspace import new_run_dir, read_input, table_input

RAW_WEATHER = "postal_daily_raw"

# Fixed names of the curated tables; each run of a job replaces its table.
WEATHER_TABLE = "us_postal_daily_metric"
STATION_TABLE = "station_location"
MEASUREMENT_TABLE = "daily_weather_measurement"

# The station looked up by the run-time filter example, and the caller of the access example.
EXAMPLE_STATION = "NQI"
EXAMPLE_MEMBER = "user007@example.org"


def raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed weather rows, every value still text."""
    return read_input(spark, data_dir, RAW_WEATHER)


def typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 commonly read typed columns, parsed straight from the landed rows."""
    return weather_view(raw_weather(spark, data_dir))


def ingest_postal_daily(spark: SparkSession, data_dir: str, table: str = WEATHER_TABLE) -> DataFrame:
    """Type every landed weather column (bad cells to null, every row kept) and replace the curated table."""
    return replace_table(typed_weather(raw_weather(spark, data_dir)), table).select(*WEATHER_VIEW_COLUMNS)


def build_station_location(spark: SparkSession, data_dir: str, table: str = STATION_TABLE) -> DataFrame:
    """Replace the station location dimension: distinct station, postal code, country and coordinates."""
    typed = typed_columns(raw_weather(spark, data_dir), stations.STATION_COLUMNS)
    return replace_table(stations.station_dimension(typed), table)


def build_daily_measurement(spark: SparkSession, data_dir: str, table: str = MEASUREMENT_TABLE) -> DataFrame:
    """Replace the measurement fact (typed rows without location columns); return its common columns."""
    fact = stations.measurement_fact(typed_weather(raw_weather(spark, data_dir)))
    return replace_table(fact, table).select(*stations.MEASUREMENT_VIEW_COLUMNS)


def filter_by_station(spark: SparkSession, data_dir: str, station: str = EXAMPLE_STATION, table: str | None = None) -> DataFrame:
    """Typed rows of one station; the table and the code are bound as parameters, never spliced into SQL.

    `table` names a typed weather table or view; without it the landed rows of the folder are read.
    """
    if table is None:
        table = "typed_weather_rows"
        typed_view(spark, data_dir).createOrReplaceTempView(table)
    return filter_by_parameter(spark, table, "station_code", station).select(*WEATHER_VIEW_COLUMNS)


def weather_date_range(spark: SparkSession, data_dir: str, start: str = "2023-04-25", end: str = "2023-04-30") -> DataFrame:
    """Typed rows dated from `start` to `end`, both included.

    Valid date texts sort like the dates they spell, so a range test on the raw text is applied first:
    Parquet can use it to skip row groups, and the exact test on the typed date follows.
    """
    raw = raw_weather(spark, data_dir)
    prefiltered = raw.filter(F.col("date").between(F.lit(start), F.lit(end)))
    return weather_view(prefiltered).filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def latest_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows on the latest date present in the table."""
    return agg.latest_date_rows(typed_view(spark, data_dir))


def my_station_rows(spark: SparkSession, data_dir: str, member: str = EXAMPLE_MEMBER) -> DataFrame:
    """Typed rows of the stations granted to `member` (exact text), each weather row once."""
    grants = read_input(spark, data_dir, "access_grants")
    granted = grants.filter(F.col("member") == F.lit(member)).select("station_code").distinct()
    return typed_view(spark, data_dir).join(granted, "station_code", "left_semi").select(
        *WEATHER_VIEW_COLUMNS
    )


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A handful of typed rows for a quick look; which rows is not defined."""
    return typed_view(spark, data_dir).limit(n)


def curate_monthly_averages(
    spark: SparkSession, data_dir: str, table_path: str | None = None, new_table: bool = False
) -> DataFrame:
    """Clean the typed rows, roll them up per station and month, and fully overwrite the monthly table.

    The rows the cleaning removes are written, with their reason, to a `rejected_rows` table beside the
    monthly table so the drops can be logged. Without `table_path` both go to a fresh folder of this run;
    `new_table` says that a given path is such a fresh folder.
    """
    typed = typed_columns(raw_weather(spark, data_dir), cleaning.MONTHLY_INPUT_COLUMNS)
    monthly = agg.monthly_averages(cleaning.clean_for_monthly(typed))
    path = table_path or f"{new_run_dir(spark, 'curate_monthly_averages')}/monthly_averages"
    fresh = new_table or table_path is None
    stored = overwrite_table(spark, monthly, path, new=fresh)
    overwrite_table(spark, cleaning.rejected_rows(typed), f"{path.rstrip('/')}_rejected_rows", new=fresh)
    return stored


def rejected_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the monthly cleaning removes, with the reason, written to a table for logging."""
    typed = typed_columns(raw_weather(spark, data_dir), cleaning.MONTHLY_INPUT_COLUMNS)
    rejected = cleaning.rejected_rows(typed)
    return overwrite_table(spark, rejected, f"{new_run_dir(spark, 'rejected_weather_rows')}/rejected_rows", new=True)


def monthly_avg_view(spark: SparkSession, data_dir: str, name: str = "monthly_avg_view") -> DataFrame:
    """Define the uncleaned monthly averages as a named view and query it.

    The view is stored as SQL text over the path of the landed rows, so every read sees the files present then.
    """
    raw = raw_weather(spark, data_dir)
    names = ["station_code", "date", "temperature_avg", "wind_speed_avg", "precipitation_probability", "rain_lwe_total"]
    typed = ", ".join(typed_column_sql(raw, column) for column in names)
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {quote_name(name)} AS
        SELECT station_code, month(date) AS month, avg(temperature_avg) AS avg_temperature, avg(wind_speed_avg) AS avg_wind_speed,
               avg(precipitation_probability) AS avg_precip_probability, avg(rain_lwe_total) AS avg_rain_lwe
        FROM (SELECT {typed} FROM parquet.{quote_name(table_input(data_dir, RAW_WEATHER))})
        GROUP BY station_code, month(date)"""
    )
    return spark.table(name)


def summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: rows, distinct postal codes and one-decimal means."""
    cols = ["postal_code", "temperature_avg", "precipitation_probability", "humidity_relative_avg", "wind_speed_avg"]
    return agg.summary_kpis(typed_columns(raw_weather(spark, data_dir), cols))


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-decimal daily means of temperature, highs, lows, precipitation, humidity and wind."""
    cols = [
        "date",
        "temperature_avg",
        "temperature_max",
        "temperature_min",
        "precipitation_probability",
        "humidity_relative_avg",
        "wind_speed_avg",
    ]
    return agg.daily_trends(typed_columns(raw_weather(spark, data_dir), cols))


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight most frequent short condition phrases."""
    return agg.top_conditions(typed_columns(raw_weather(spark, data_dir), ["phrase_short"]))


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day means per whole-degree cell with more than twenty rows."""
    cols = ["date", "latitude", "longitude", "temperature_avg", "precipitation_probability"]
    return agg.temperature_grid(typed_columns(raw_weather(spark, data_dir), cols))


def metric_view_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature by day, week and calendar month."""
    return agg.metric_by_grains(typed_columns(raw_weather(spark, data_dir), ["date", "temperature_avg"]))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal code, its reporting span and the days missing within it."""
    return agg.coverage_gaps(typed_columns(raw_weather(spark, data_dir), ["postal_code", "date"]))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, its date span, arrival time and delay in whole hours."""
    return agg.late_landings(typed_columns(raw_weather(spark, data_dir), ["date", "source_file", "landed_at"]))


def approx_unique_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of the number of distinct postal codes."""
    return agg.approx_unique_locations(typed_columns(raw_weather(spark, data_dir), ["postal_code"]))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of mean temperature per calendar month."""
    return agg.approx_monthly_quantiles(typed_columns(raw_weather(spark, data_dir), ["date", "temperature_avg"]))


def station_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: rows, landed files, and the median and largest delay in hours from the observation
    date to its landing, to find stations whose data is routinely late.

    The median is a bounded percentile sketch per station, so a station with a large share of all rows
    never holds its values in one task.
    """
    rows = typed_columns(raw_weather(spark, data_dir), ["station_code", "date", "source_file", "landed_at"])
    hours = (F.unix_seconds("landed_at") - F.unix_date("date").cast("bigint") * F.lit(86400)) / F.lit(3600.0)
    return (
        rows.filter(F.col("station_code").isNotNull())
        .withColumn("_h", F.when(F.col("date").isNotNull(), hours))
        .groupBy("station_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("source_file").alias("files"),
            F.percentile_approx("_h", 0.5, 10_000).alias("median_delay_hours"),
            F.max("_h").alias("max_delay_hours"),
        )
    )
