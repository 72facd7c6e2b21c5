"""The monthly upsert chain restated as plain SQL: the last change to each key wins."""

from galecast.plans.weather_sql import CURATE_MONTHLY_AVERAGES_SQL

APPLY_MONTHLY_CHANGES_SQL = f"""WITH base AS ({CURATE_MONTHLY_AVERAGES_SQL}),
ch AS (
  SELECT station_code, CAST(month AS INTEGER) AS month, avg_temperature, avg_wind_speed, avg_rain_lwe,
         row_number() OVER (PARTITION BY station_code, CAST(month AS INTEGER)
                            ORDER BY batch_time DESC, batch_id DESC, change_id DESC) AS rn
  FROM monthly_changes WHERE station_code IS NOT NULL AND month IS NOT NULL
),
last AS (SELECT * FROM ch WHERE rn = 1)
SELECT coalesce(l.station_code, b.station_code) AS station_code, coalesce(l.month, b.month) AS month,
       CASE WHEN l.station_code IS NOT NULL THEN l.avg_temperature ELSE b.avg_temperature END AS avg_temperature,
       CASE WHEN l.station_code IS NOT NULL THEN l.avg_wind_speed ELSE b.avg_wind_speed END AS avg_wind_speed,
       CASE WHEN l.station_code IS NOT NULL THEN l.avg_rain_lwe ELSE b.avg_rain_lwe END AS avg_rain_lwe
FROM base b FULL OUTER JOIN last l ON b.station_code = l.station_code AND b.month = l.month"""

MONTHLY_HISTORY_COUNTS_SQL = f"""WITH base AS ({CURATE_MONTHLY_AVERAGES_SQL}),
batches AS (SELECT batch_id, row_number() OVER (ORDER BY batch_time, batch_id) AS version
            FROM (SELECT DISTINCT batch_time, batch_id FROM monthly_changes)),
firsts AS (
  SELECT station_code, month, min(version) AS v FROM (
    SELECT station_code, month, 0 AS version FROM base
    UNION ALL
    SELECT c.station_code, CAST(c.month AS INTEGER), b.version FROM monthly_changes c JOIN batches b USING (batch_id)
    WHERE c.station_code IS NOT NULL AND c.month IS NOT NULL)
  GROUP BY 1, 2
),
versions AS (SELECT 0 AS version, CAST(NULL AS BIGINT) AS batch_id UNION ALL SELECT version, batch_id FROM batches)
SELECT v.version, CASE WHEN v.version = 0 THEN 'WRITE' ELSE 'MERGE' END AS operation, v.batch_id,
       (SELECT count(*) FROM firsts f WHERE f.v <= v.version) AS row_count
FROM versions v"""
