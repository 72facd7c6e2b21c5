"""The station-join reports restated as plain SQL over the landed tables."""

from galecast.plans.weather_sql import TYPED_WEATHER_SQL


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL text of the great-circle distance in metres (null when a coordinate is null)."""
    a = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    # least/greatest skip nulls, so the null test must come first.
    nulls = f"{lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL"
    return f"(CASE WHEN {nulls} THEN NULL ELSE 2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0, {a})))) END)"


JOINED_SQL = f"""{TYPED_WEATHER_SQL},
dim AS (SELECT DISTINCT station_code, postal_code, country_code, latitude, longitude FROM typed),
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY postal_code NULLS LAST,
                                 latitude NULLS LAST, longitude NULLS LAST, country_code NULLS FIRST) AS rn
    FROM dim WHERE station_code IS NOT NULL) WHERE rn = 1
),
joined AS (
  SELECT t.station_code, t.date, t.phrase_short, t.phrase_long, t.temperature_avg, t.temperature_max,
         t.temperature_min, t.precipitation_probability, t.rain_lwe_total, t.wind_speed_avg,
         t.humidity_relative_avg, o.postal_code, o.country_code, o.latitude, o.longitude
  FROM typed t JOIN one o ON t.station_code = o.station_code
),
hot AS (SELECT * FROM joined WHERE (temperature_avg - 32) * 5 / 9 > 30)"""

STATION_WEATHER_JOIN_SQL = f"""WITH {JOINED_SQL}
SELECT station_code, date, phrase_short, phrase_long, temperature_avg, temperature_max, temperature_min,
       precipitation_probability, rain_lwe_total, wind_speed_avg, postal_code, country_code, latitude, longitude
FROM joined"""

HOT_DAY_COUNT_SQL = f"WITH {JOINED_SQL} SELECT count(*) AS hot_rows FROM hot"

_HEAT = """SELECT station_code, count(*) AS hot_days, max((temperature_max - 32) * 5 / 9) AS max_temperature,
       avg(wind_speed_avg) AS avg_wind_speed, avg(humidity_relative_avg) AS avg_humidity"""

HEAT_SUMMARY_SQL = f"WITH {JOINED_SQL} {_HEAT} FROM hot GROUP BY station_code ORDER BY hot_days DESC, station_code"

HEAT_SUMMARY_RALEIGH_SQL = f"""WITH {JOINED_SQL} {_HEAT} FROM hot
WHERE {haversine_sql('latitude', 'longitude', '35.7796', '-78.6382')} <= 100000
GROUP BY station_code ORDER BY hot_days DESC, station_code"""

CLIMATE_SQL = f"""{JOINED_SQL},
climate AS (SELECT station_code, latitude, longitude, CAST(month(date) AS INTEGER) AS month,
       avg(temperature_avg) AS avg_temperature, avg(wind_speed_avg) AS avg_wind_speed
FROM joined GROUP BY 1, 2, 3, 4)"""

CLIMATE_SUMMARY_SQL = f"WITH {CLIMATE_SQL} SELECT * FROM climate"

CLIMATE_SUMMARY_SEATTLE_SQL = f"""WITH {CLIMATE_SQL} SELECT * FROM climate
WHERE {haversine_sql('latitude', 'longitude', '47.6061', '-122.3328')} <= 200000"""

STATIONS_WITHIN_RADIUS_SQL = f"""WITH {JOINED_SQL},
d AS (SELECT *, {haversine_sql('latitude', 'longitude', '35.7796', '-78.6382')} AS distance_m FROM dim)
SELECT * FROM d WHERE distance_m <= 100000"""

STATION_LOCATION_CONFLICTS_SQL = f"""WITH {JOINED_SQL}
SELECT station_code, count(*) AS location_rows, count(DISTINCT postal_code) AS postal_codes,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END)
         AS coordinate_pairs
FROM dim WHERE station_code IS NOT NULL GROUP BY station_code HAVING count(*) > 1"""
