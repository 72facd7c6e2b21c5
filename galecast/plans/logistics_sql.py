"""The delivery jobs restated as plain SQL over the landed tables."""

from galecast.plans.weather_sql import TYPED_WEATHER_SQL, date_sql, number_sql

TYPED_DELIVERIES_SQL = f"""
deliv AS (
  SELECT delivery_id, origin_postal_code, destination_postal_code, {date_sql('ship_date')} AS ship_date,
         {date_sql('expected_delivery_date')} AS expected_delivery_date,
         {date_sql('actual_delivery_date')} AS actual_delivery_date, package_type,
         {number_sql('weight_kg')} AS weight_kg, priority, status, carrier, customer_name, exported_at,
         weight_kg AS raw_weight
  FROM delivery_raw
),
limits AS (
  SELECT package_type, {number_sql('max_temperature')} AS max_temperature,
         {number_sql('min_temperature')} AS min_temperature, {number_sql('max_wind_gust')} AS max_wind_gust,
         {number_sql('max_precipitation_probability')} AS max_precipitation_probability,
         {number_sql('max_snow_probability')} AS max_snow_probability,
         {number_sql('max_ice_probability')} AS max_ice_probability,
         {number_sql('humidity_relative_max')} AS humidity_relative_max, sensitivity_notes
  FROM package_limits_raw
)"""

INGEST_DELIVERY_SCHEDULE_SQL = f"""WITH {TYPED_DELIVERIES_SQL}
SELECT * EXCLUDE (exported_at, raw_weight) FROM deliv"""

INGEST_PACKAGE_LIMITS_SQL = f"WITH {TYPED_DELIVERIES_SQL} SELECT * FROM limits"

RISK_SQL = f"""{TYPED_WEATHER_SQL}, {TYPED_DELIVERIES_SQL},
wl AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY postal_code, date ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM typed WHERE postal_code IS NOT NULL AND date IS NOT NULL) WHERE rn = 1
),
lim AS (
  SELECT package_type, min(max_temperature) AS max_temperature, max(min_temperature) AS min_temperature,
         min(max_wind_gust) AS max_wind_gust, min(max_precipitation_probability) AS max_precipitation_probability,
         min(max_snow_probability) AS max_snow_probability, min(max_ice_probability) AS max_ice_probability,
         min(humidity_relative_max) AS humidity_relative_max
  FROM limits GROUP BY package_type
),
j AS (
  SELECT d.*, w.postal_code IS NOT NULL AND l.package_type IS NOT NULL AS known,
    list_filter([
      CASE WHEN w.temperature_max > l.max_temperature THEN 'heat' END,
      CASE WHEN w.temperature_min < l.min_temperature THEN 'cold' END,
      CASE WHEN w.wind_gust_max > l.max_wind_gust THEN 'wind' END,
      CASE WHEN w.precipitation_probability > l.max_precipitation_probability THEN 'precipitation' END,
      CASE WHEN w.snow_probability > l.max_snow_probability THEN 'snow' END,
      CASE WHEN w.ice_probability > l.max_ice_probability THEN 'ice' END,
      CASE WHEN w.humidity_relative_max > l.humidity_relative_max THEN 'humidity' END], lambda x: x IS NOT NULL) AS b
  FROM deliv d
  LEFT JOIN wl w ON d.destination_postal_code = w.postal_code AND d.expected_delivery_date = w.date
  LEFT JOIN lim l ON d.package_type = l.package_type
),
risked AS (
  SELECT *, CASE WHEN known THEN b ELSE []::VARCHAR[] END AS breaches,
         CASE WHEN NOT known THEN 'unknown' WHEN len(b) > 0 THEN 'at_risk' ELSE 'ok' END AS risk
  FROM j
)"""

DELIVERY_WEATHER_RISK_SQL = f"""WITH {RISK_SQL}
SELECT delivery_id, destination_postal_code, expected_delivery_date, package_type, breaches, risk FROM risked"""

DELAY_BY_WEATHER_RISK_SQL = f"""WITH {RISK_SQL}
SELECT risk, count(*) AS deliveries,
       count(CASE WHEN actual_delivery_date IS NOT NULL AND expected_delivery_date IS NOT NULL THEN 1 END) AS delivered,
       avg(CASE WHEN actual_delivery_date IS NOT NULL AND expected_delivery_date IS NOT NULL
                THEN actual_delivery_date - expected_delivery_date END) AS avg_delay_days
FROM risked GROUP BY risk"""

RISK_DELIVERIES_DAILY_SQL = f"""WITH {RISK_SQL}
SELECT expected_delivery_date, package_type, count(*) AS deliveries,
       count(CASE WHEN risk = 'at_risk' THEN 1 END) AS at_risk, count(CASE WHEN risk = 'unknown' THEN 1 END) AS unknown
FROM risked WHERE expected_delivery_date IS NOT NULL GROUP BY 1, 2"""

CARRIER_ON_TIME_RATE_SQL = f"""WITH {TYPED_DELIVERIES_SQL},
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY exported_at DESC, status DESC) AS rn
                 FROM deliv) WHERE rn = 1
)
SELECT carrier, CAST(date_trunc('month', expected_delivery_date) AS DATE) AS month_start, count(*) AS delivered,
       count(CASE WHEN actual_delivery_date <= expected_delivery_date THEN 1 END) AS on_time,
       count(CASE WHEN actual_delivery_date <= expected_delivery_date THEN 1 END) / count(*) AS on_time_rate
FROM cur WHERE status = 'delivered' AND expected_delivery_date IS NOT NULL AND actual_delivery_date IS NOT NULL
GROUP BY 1, 2"""

DELIVERY_REJECTS_SQL = f"""WITH {TYPED_DELIVERIES_SQL},
c AS (
  SELECT delivery_id, package_type, raw_weight AS weight_kg, exported_at,
    list_filter([
      CASE WHEN ship_date IS NULL THEN 'bad_ship_date' END,
      CASE WHEN expected_delivery_date IS NULL THEN 'bad_expected_date' END,
      CASE WHEN deliv.weight_kg IS NULL OR deliv.weight_kg <= 0 THEN 'bad_weight' END,
      CASE WHEN package_type IS NULL OR package_type NOT IN (SELECT package_type FROM limits) THEN 'unknown_package' END,
      CASE WHEN status = 'delivered' AND actual_delivery_date IS NULL THEN 'bad_actual_date' END],
      lambda x: x IS NOT NULL) AS reasons
  FROM deliv
)
SELECT * FROM c WHERE len(reasons) > 0"""

CARRIER_WEATHER_EXPOSURE_SQL = RISK_SQL.replace(
    "FROM deliv d\n  LEFT JOIN wl w",
    "FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id "
    "ORDER BY exported_at DESC, status DESC) AS rn FROM deliv) WHERE rn = 1) d\n  LEFT JOIN wl w",
)
CARRIER_WEATHER_EXPOSURE_SQL = f"""WITH {CARRIER_WEATHER_EXPOSURE_SQL}
SELECT carrier, CAST(date_trunc('month', expected_delivery_date) AS DATE) AS month_start, count(*) AS deliveries,
       count(CASE WHEN risk = 'at_risk' THEN 1 END) AS at_risk, count(CASE WHEN risk = 'unknown' THEN 1 END) AS unknown,
       CASE WHEN count(*) - count(CASE WHEN risk = 'unknown' THEN 1 END) > 0
            THEN count(CASE WHEN risk = 'at_risk' THEN 1 END) / (count(*) - count(CASE WHEN risk = 'unknown' THEN 1 END))
       END AS at_risk_share
FROM risked WHERE expected_delivery_date IS NOT NULL GROUP BY 1, 2"""

# RISK_SQL over each delivery's last export only.
CURRENT_RISK_SQL = RISK_SQL.replace(
    "FROM deliv d\n  LEFT JOIN wl w",
    "FROM (SELECT * FROM deliv QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY exported_at DESC, status DESC) = 1) d\n"
    "  LEFT JOIN wl w",
)

BREACH_SQL = """coalesce(w.temperature_max > l.max_temperature, false) OR coalesce(w.temperature_min < l.min_temperature, false)
  OR coalesce(w.wind_gust_max > l.max_wind_gust, false) OR coalesce(w.precipitation_probability > l.max_precipitation_probability, false)
  OR coalesce(w.snow_probability > l.max_snow_probability, false) OR coalesce(w.ice_probability > l.max_ice_probability, false)
  OR coalesce(w.humidity_relative_max > l.humidity_relative_max, false)"""

RESCHEDULE_AT_RISK_SQL = f"""WITH {CURRENT_RISK_SQL},
o AS (SELECT * FROM risked WHERE risk = 'at_risk' AND actual_delivery_date IS NULL
        AND (status IS NULL OR status NOT IN ('delivered', 'cancelled'))),
n AS (SELECT o.*, (SELECT min(w.date) FROM wl w, lim l WHERE w.postal_code = o.destination_postal_code AND w.date > o.expected_delivery_date
        AND l.package_type = o.package_type AND NOT ({BREACH_SQL})) AS next_ok_date FROM o)
SELECT delivery_id, destination_postal_code, package_type, expected_delivery_date, next_ok_date,
       next_ok_date - expected_delivery_date AS days_later FROM n"""

PACKAGE_MONTH_RISK_SQL = f"""WITH {RISK_SQL}
SELECT l.package_type, w.station_code, month(w.date) AS month, count(*) AS days, count(CASE WHEN {BREACH_SQL} THEN 1 END) AS risk_days,
       count(CASE WHEN {BREACH_SQL} THEN 1 END) / count(*) AS risk_share
FROM wl w CROSS JOIN lim l GROUP BY 1, 2, 3"""

DELIVERY_WEATHER_OUTCOMES_SQL = f"""WITH {CURRENT_RISK_SQL},
c AS (
  SELECT package_type, count(*) FILTER (risk = 'at_risk') AS at_risk_delivered,
         count(*) FILTER (risk = 'at_risk' AND actual_delivery_date > expected_delivery_date) AS at_risk_late,
         count(*) FILTER (risk = 'ok') AS ok_delivered,
         count(*) FILTER (risk = 'ok' AND actual_delivery_date > expected_delivery_date) AS ok_late,
         count(*) FILTER (risk = 'unknown') AS unknown_delivered
  FROM risked WHERE status = 'delivered' AND expected_delivery_date IS NOT NULL AND actual_delivery_date IS NOT NULL GROUP BY 1
)
SELECT package_type, at_risk_delivered, at_risk_late, at_risk_late / nullif(at_risk_delivered, 0) AS at_risk_late_rate,
       ok_delivered, ok_late, ok_late / nullif(ok_delivered, 0) AS ok_late_rate, unknown_delivered,
       at_risk_late / nullif(at_risk_delivered, 0) > ok_late / nullif(ok_delivered, 0) AS late_more_often
FROM c"""

DELIVERY_STATUS_HISTORY_SQL = """WITH e AS (
  SELECT delivery_id, exported_at, max(status) AS status FROM delivery_raw GROUP BY 1, 2),
s AS (SELECT *, lag(status) OVER w IS DISTINCT FROM status OR row_number() OVER w = 1 AS starts
      FROM e WINDOW w AS (PARTITION BY delivery_id ORDER BY exported_at)),
n AS (SELECT *, count_if(starts) OVER (PARTITION BY delivery_id ORDER BY exported_at) AS period FROM s),
p AS (SELECT delivery_id, period, min(exported_at) AS valid_from, max(status) AS status, count(*) AS exports FROM n GROUP BY 1, 2)
SELECT delivery_id, valid_from, lead(valid_from) OVER (PARTITION BY delivery_id ORDER BY valid_from) AS valid_to, status, exports FROM p"""
