"""Station dimension, the measurement fact, and joins between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.geo import haversine_m, within_radius
from galecast.functions.text import to_celsius

STATION_COLUMNS = ("station_code", "postal_code", "country_code", "latitude", "longitude")

# Typed columns that carry location, dropped from the measurement fact.
LOCATION_COLUMNS = ("postal_code", "country_code", "latitude", "longitude")

# The measurement columns most reports read.
MEASUREMENT_VIEW_COLUMNS = (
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


def station_dimension(typed: DataFrame) -> DataFrame:
    """Distinct (station, postal code, country, latitude, longitude); null is a value of its own."""
    return typed.select(*STATION_COLUMNS).distinct()


def measurement_fact(typed: DataFrame) -> DataFrame:
    """Typed rows without location columns; rows are not deduplicated."""
    return typed.drop(*LOCATION_COLUMNS)


def one_location_per_station(stations: DataFrame) -> DataFrame:
    """For each non-null station, the location row with the smallest postal code, then latitude, then
    longitude, nulls last.

    Expressed as `min` of a sort-key struct, so it is a partially aggregated groupBy and a station that
    serves thousands of postal codes never lands in one task as a whole group.
    """
    key = F.struct(
        F.col("postal_code").isNull().alias("k1"),
        F.col("postal_code").alias("k2"),
        F.col("latitude").isNull().alias("k3"),
        F.col("latitude").alias("k4"),
        F.col("longitude").isNull().alias("k5"),
        F.col("longitude").alias("k6"),
        F.col("country_code").alias("k7"),
    )
    best = stations.filter(F.col("station_code").isNotNull()).groupBy("station_code").agg(F.min(key).alias("k"))
    return best.select(
        "station_code",
        F.col("k.k2").alias("postal_code"),
        F.col("k.k7").alias("country_code"),
        F.col("k.k4").alias("latitude"),
        F.col("k.k6").alias("longitude"),
    )


def join_station_location(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Give each measurement row the coordinates of its station; `locations` holds one row for each station.

    Rows whose station is null or unknown are dropped. Read `locations` from a stored table, whose size Spark knows.
    """
    return fact.filter(F.col("station_code").isNotNull()).join(locations, "station_code", "inner")


def hot_rows(joined: DataFrame, threshold_c: float = 30.0) -> DataFrame:
    """Rows whose mean temperature in Celsius is strictly above the threshold; null or NaN is never hot."""
    t = F.col("temperature_avg")
    return joined.filter(t.isNotNull() & ~F.isnan(t) & (to_celsius(t) > F.lit(threshold_c)))


def heat_summary(hot: DataFrame) -> DataFrame:
    """Per station over hot rows: hot-day count, highest maximum in Celsius, mean wind and humidity."""
    return (
        hot.groupBy("station_code")
        .agg(
            F.count(F.lit(1)).alias("hot_days"),
            F.max(to_celsius("temperature_max")).alias("max_temperature"),
            F.avg("wind_speed_avg").alias("avg_wind_speed"),
            F.avg("humidity_relative_avg").alias("avg_humidity"),
        )
        .orderBy(F.col("hot_days").desc(), F.col("station_code").asc())
    )


def climate_summary(joined: DataFrame) -> DataFrame:
    """Mean temperature and wind per station, its coordinates and month number."""
    return joined.groupBy("station_code", "latitude", "longitude", F.month("date").alias("month")).agg(
        F.avg("temperature_avg").alias("avg_temperature"),
        F.avg("wind_speed_avg").alias("avg_wind_speed"),
    )


def filter_within_radius(df: DataFrame, lat: float, lon: float, metres: float) -> DataFrame:
    """Rows whose point lies within `metres` of (lat, lon); a latitude band is tested first so Parquet can
    skip row groups, then the exact great-circle distance."""
    return df.filter(within_radius("latitude", "longitude", lat, lon, metres))


def stations_within_radius(stations: DataFrame, lat: float, lon: float, metres: float) -> DataFrame:
    """Location rows within `metres` of a point, with their unrounded distance."""
    return filter_within_radius(stations, lat, lon, metres).withColumn(
        "distance_m", haversine_m("latitude", "longitude", lat, lon)
    )


def station_location_conflicts(stations: DataFrame) -> DataFrame:
    """Stations with more than one location row, so joins on the code alone would multiply rows."""
    pair = F.when(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude")
    )
    return (
        stations.filter(F.col("station_code").isNotNull())
        .groupBy("station_code")
        .agg(
            F.count(F.lit(1)).alias("location_rows"),
            F.count_distinct("postal_code").alias("postal_codes"),
            F.count_distinct(pair).alias("coordinate_pairs"),
        )
        .filter(F.col("location_rows") > 1)
    )
