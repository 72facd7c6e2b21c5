"""Named jobs joining measurements to station locations: heat and climate reports and radius filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.operators import stations
from galecast.operators.typing import typed_columns
from galecast.plans.weather import raw_weather
from galecast.tables.named import replace_table
from galecast.workspace import new_run_dir

# Points the regional heat and climate reports are centred on: (latitude, longitude, radius in metres).
RALEIGH = (35.7796, -78.6382, 100_000.0)
SEATTLE = (47.6061, -122.3328, 200_000.0)

JOINED_EXTRA = ("humidity_relative_avg",)


def joined_rows(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Measurement rows with the coordinates of one location of their station.

    The station locations are stored first. Spark then knows their size and, while it is small, sends them to the
    measurements instead of gathering those by station.
    """
    raw = raw_weather(spark, data_dir)
    fact = typed_columns(raw, [*stations.MEASUREMENT_VIEW_COLUMNS, *extra])
    dim = stations.one_location_per_station(typed_columns(raw, stations.STATION_COLUMNS))
    path = f"{new_run_dir(spark, 'station_locations')}/locations"
    dim.write.parquet(path)
    return stations.join_station_location(fact, spark.read.schema(dim.schema).parquet(path))


def station_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement rows with the coordinates of one location of their station."""
    joined = joined_rows(spark, data_dir)
    return joined.select(*stations.MEASUREMENT_VIEW_COLUMNS, *stations.LOCATION_COLUMNS)


def hot_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows whose mean temperature is above 30 degrees Celsius."""
    return stations.hot_rows(joined_rows(spark, data_dir)).agg(F.count(F.lit(1)).alias("hot_rows"))


def heat_summary(spark: SparkSession, data_dir: str, table: str = "heat_summary") -> DataFrame:
    """Per-station heat report over hot rows, which replaces a table, read back in report order."""
    report = stations.heat_summary(stations.hot_rows(joined_rows(spark, data_dir, JOINED_EXTRA)))
    return replace_table(report, table).orderBy(F.col("hot_days").desc(), F.col("station_code").asc())


def heat_summary_raleigh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heat report restricted to hot rows within 100 km of Raleigh."""
    lat, lon, metres = RALEIGH
    hot = stations.hot_rows(joined_rows(spark, data_dir, JOINED_EXTRA))
    return stations.heat_summary(stations.filter_within_radius(hot, lat, lon, metres))


def climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature and wind per station, its coordinates and month number."""
    return stations.climate_summary(joined_rows(spark, data_dir))


def climate_summary_seattle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly climate summary of stations within 200 km of Seattle."""
    lat, lon, metres = SEATTLE
    return stations.filter_within_radius(stations.climate_summary(joined_rows(spark, data_dir)), lat, lon, metres)


def stations_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station locations within 100 km of Raleigh, with their distance in metres."""
    lat, lon, metres = RALEIGH
    dim = stations.station_dimension(typed_columns(raw_weather(spark, data_dir), stations.STATION_COLUMNS))
    return stations.stations_within_radius(dim, lat, lon, metres)


def station_location_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with more than one location row, which would multiply joined rows."""
    dim = stations.station_dimension(typed_columns(raw_weather(spark, data_dir), stations.STATION_COLUMNS))
    return stations.station_location_conflicts(dim)
