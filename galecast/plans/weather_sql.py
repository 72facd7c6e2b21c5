"""The weather jobs restated as plain SQL over the landed tables, for cross-checking in another engine.

Each constant computes the same rows as the job of the same name in `galecast.plans.weather`, reading
the raw tables by name. The typing rules are spelled out in SQL: a number is a whole-cell decimal text
(white space around it allowed), a date a whole-cell YYYY-MM-DD text that is a real calendar day.
"""

NUMBER_TEXT = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*"


def number_sql(col: str) -> str:
    """SQL text (for the cross-checking engine) of the number rule."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{NUMBER_TEXT}') "
        f"THEN CAST(regexp_extract({col}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AS DOUBLE) END"
    )


def date_sql(col: str) -> str:
    """SQL text (for the cross-checking engine) of the date rule."""
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({col} AS DATE) END"


def rounded_mean_sql(col: str) -> str:
    """Mean rounded half away from zero to one decimal, in exact integer micro-units."""
    total = f"sum(CAST(round({col} * 1000000) AS HUGEINT))"
    n = f"count({col})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"sign({total}) * ((2 * abs({total}) + {n} * 100000) // (2 * {n} * 100000)) / 10.0 END)"
    )


TYPED_WEATHER_SQL = f"""
typed AS (
  SELECT POSTAL_CODE AS postal_code, COUNTRY_CODE AS country_code,
         {number_sql('latitude')} AS latitude, {number_sql('longitude')} AS longitude,
         station_code, {date_sql('date')} AS date, phrase_short, phrase_long,
         {number_sql('temperature_avg')} AS temperature_avg,
         {number_sql('temperature_max')} AS temperature_max,
         {number_sql('temperature_min')} AS temperature_min,
         {number_sql('precipitation_probability')} AS precipitation_probability,
         {number_sql('rain_lwe_total')} AS rain_lwe_total,
         {number_sql('wind_speed_avg')} AS wind_speed_avg,
         {number_sql('humidity_relative_avg')} AS humidity_relative_avg,
         {number_sql('wind_gust_max')} AS wind_gust_max,
         {number_sql('snow_probability')} AS snow_probability,
         {number_sql('ice_probability')} AS ice_probability,
         {number_sql('humidity_relative_max')} AS humidity_relative_max,
         source_file, landed_at
  FROM postal_daily_raw
)"""

VIEW_COLUMNS_SQL = (
    "postal_code, country_code, latitude, longitude, station_code, date, phrase_short, phrase_long, "
    "temperature_avg, temperature_max, temperature_min, precipitation_probability, rain_lwe_total, wind_speed_avg"
)

INGEST_POSTAL_DAILY_SQL = f"WITH {TYPED_WEATHER_SQL} SELECT {VIEW_COLUMNS_SQL} FROM typed"

WEATHER_DATE_RANGE_SQL = (
    f"WITH {TYPED_WEATHER_SQL} SELECT {VIEW_COLUMNS_SQL} FROM typed "
    "WHERE date BETWEEN DATE '2023-04-25' AND DATE '2023-04-30'"
)

FILTER_BY_STATION_SQL = f"WITH {TYPED_WEATHER_SQL} SELECT {VIEW_COLUMNS_SQL} FROM typed WHERE station_code = 'NQI'"

LATEST_DAY_ROWS_SQL = (
    f"WITH {TYPED_WEATHER_SQL} SELECT {VIEW_COLUMNS_SQL} FROM typed WHERE date = (SELECT max(date) FROM typed)"
)

MY_STATION_ROWS_SQL = f"""WITH {TYPED_WEATHER_SQL}
SELECT {VIEW_COLUMNS_SQL} FROM typed
WHERE station_code IN (SELECT station_code FROM access_grants WHERE member = 'user007@example.org')"""

BUILD_STATION_LOCATION_SQL = (
    f"WITH {TYPED_WEATHER_SQL} SELECT DISTINCT station_code, postal_code, country_code, latitude, longitude FROM typed"
)

BUILD_DAILY_MEASUREMENT_SQL = f"""WITH {TYPED_WEATHER_SQL}
SELECT station_code, date, phrase_short, phrase_long, temperature_avg, temperature_max, temperature_min,
       precipitation_probability, rain_lwe_total, wind_speed_avg FROM typed"""

CURATE_MONTHLY_AVERAGES_SQL = f"""WITH {TYPED_WEATHER_SQL},
kept AS (
  SELECT * FROM typed
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND station_code IS NOT NULL AND date IS NOT NULL AND phrase_long IS NOT NULL
    AND temperature_avg IS NOT NULL AND NOT isnan(temperature_avg)
    AND wind_speed_avg IS NOT NULL AND NOT isnan(wind_speed_avg)
    AND rain_lwe_total IS NOT NULL AND NOT isnan(rain_lwe_total)
    AND station_code <> 'NYCG'
)
SELECT station_code, CAST(month(date) AS INTEGER) AS month, avg(temperature_avg) AS avg_temperature,
       avg(wind_speed_avg) AS avg_wind_speed, avg(rain_lwe_total) AS avg_rain_lwe
FROM kept GROUP BY 1, 2"""

REJECTED_WEATHER_ROWS_SQL = f"""WITH {TYPED_WEATHER_SQL},
marked AS (
  SELECT latitude, longitude, station_code, date, phrase_long, temperature_avg, wind_speed_avg, rain_lwe_total,
    CASE WHEN latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
           OR station_code IS NULL OR date IS NULL OR phrase_long IS NULL
           OR temperature_avg IS NULL OR isnan(temperature_avg) OR wind_speed_avg IS NULL OR isnan(wind_speed_avg)
           OR rain_lwe_total IS NULL OR isnan(rain_lwe_total) THEN 'null_value'
         WHEN station_code = 'NYCG' THEN 'excluded_station' END AS reason
  FROM typed
)
SELECT * FROM marked WHERE reason IS NOT NULL"""

MONTHLY_AVG_VIEW_SQL = f"""WITH {TYPED_WEATHER_SQL}
SELECT station_code, CAST(month(date) AS INTEGER) AS month, avg(temperature_avg) AS avg_temperature,
       avg(wind_speed_avg) AS avg_wind_speed, avg(precipitation_probability) AS avg_precip_probability,
       avg(rain_lwe_total) AS avg_rain_lwe
FROM typed GROUP BY 1, 2"""

SUMMARY_KPIS_SQL = f"""WITH {TYPED_WEATHER_SQL}
SELECT count(*) AS total_observations, count(DISTINCT postal_code) AS unique_locations,
       {rounded_mean_sql("temperature_avg")} AS avg_temp, {rounded_mean_sql("precipitation_probability")} AS avg_precip_prob,
       {rounded_mean_sql("humidity_relative_avg")} AS avg_humidity, {rounded_mean_sql("wind_speed_avg")} AS avg_wind
FROM typed"""

DAILY_TRENDS_SQL = f"""WITH {TYPED_WEATHER_SQL}
SELECT date, {rounded_mean_sql("temperature_avg")} AS avg_temp, {rounded_mean_sql("temperature_max")} AS avg_high,
       {rounded_mean_sql("temperature_min")} AS avg_low, {rounded_mean_sql("precipitation_probability")} AS avg_precip_prob,
       {rounded_mean_sql("humidity_relative_avg")} AS avg_humidity, {rounded_mean_sql("wind_speed_avg")} AS avg_wind_speed
FROM typed GROUP BY date ORDER BY date"""

TOP_CONDITIONS_SQL = f"""WITH {TYPED_WEATHER_SQL}
SELECT phrase_short AS weather_condition, count(*) AS observation_count
FROM typed WHERE phrase_short IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 8"""

TEMPERATURE_GRID_SQL = f"""WITH {TYPED_WEATHER_SQL},
day AS (SELECT * FROM typed WHERE date = (SELECT max(date) FROM typed))
SELECT round(latitude, 0) + 0.0 AS latitude, round(longitude, 0) + 0.0 AS longitude,
       {rounded_mean_sql("temperature_avg")} AS avg_temp, {rounded_mean_sql("precipitation_probability")} AS avg_precip_prob,
       count(*) AS obs_count
FROM day GROUP BY 1, 2 HAVING count(*) > 20 ORDER BY obs_count DESC"""

METRIC_VIEW_TEMPERATURE_SQL = f"""WITH {TYPED_WEATHER_SQL},
d AS (SELECT date, temperature_avg FROM typed WHERE date IS NOT NULL)
SELECT 'day' AS grain, date AS period_start, avg(temperature_avg) AS avg_temperature, count(*) AS observations
FROM d GROUP BY 2
UNION ALL
SELECT 'week', CAST(date_trunc('week', date) AS DATE), avg(temperature_avg), count(*) FROM d GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', date) AS DATE), avg(temperature_avg), count(*) FROM d GROUP BY 2"""

COVERAGE_GAPS_SQL = f"""WITH {TYPED_WEATHER_SQL}
SELECT postal_code, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days_present,
       (max(date) - min(date) + 1) - count(DISTINCT date) AS days_missing
FROM typed WHERE postal_code IS NOT NULL AND date IS NOT NULL GROUP BY postal_code"""

LATE_LANDINGS_SQL = f"""WITH {TYPED_WEATHER_SQL}
SELECT source_file, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       max(landed_at) AS landed_at,
       CAST(floor((epoch(max(landed_at)) - epoch(CAST(min(date) AS TIMESTAMP))) / 3600) AS BIGINT) AS delay_hours
FROM typed GROUP BY source_file"""
