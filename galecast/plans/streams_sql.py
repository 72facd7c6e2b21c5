"""The final state of each stream as plain SQL over the landed tables."""

STREAM_DAILY_KPIS_SQL = r"""WITH t AS (
  SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS d,
         CASE WHEN regexp_full_match(temperature_avg, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
              THEN CAST(regexp_extract(temperature_avg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS DOUBLE) END AS temp,
         landed_at
  FROM postal_daily_raw
),
f AS (SELECT d, temp, landed_at > CAST(d AS TIMESTAMP) + INTERVAL 72 HOUR AS late FROM t WHERE d IS NOT NULL)
SELECT d AS date, count(CASE WHEN NOT late THEN 1 END) AS observations,
  CASE WHEN count(CASE WHEN NOT late THEN temp END) = 0 THEN NULL ELSE
    sign(sum(CASE WHEN NOT late THEN CAST(round(temp * 1000000) AS HUGEINT) END))
    * ((2 * abs(sum(CASE WHEN NOT late THEN CAST(round(temp * 1000000) AS HUGEINT) END))
        + count(CASE WHEN NOT late THEN temp END) * 100000)
       // (2 * count(CASE WHEN NOT late THEN temp END) * 100000)) / 10.0 END AS avg_temp,
  count(CASE WHEN late THEN 1 END) AS late_rows
FROM f GROUP BY d"""

STREAM_HEAT_ALERTS_SQL = r"""WITH t AS (
  SELECT POSTAL_CODE AS postal_code,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS date,
         CASE WHEN regexp_full_match(temperature_avg, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
              THEN CAST(regexp_extract(temperature_avg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS DOUBLE) END AS temp,
         landed_at, source_file
  FROM postal_daily_raw
),
h AS (SELECT *, row_number() OVER (PARTITION BY postal_code, date ORDER BY landed_at, source_file) AS rn
      FROM t WHERE postal_code IS NOT NULL AND date IS NOT NULL AND (temp - 32) * 5 / 9 > 30)
SELECT postal_code, date, (temp - 32) * 5 / 9 AS temperature_c, landed_at AS alerted_at FROM h WHERE rn = 1"""

STREAM_DELIVERY_STATUS_SQL = r"""WITH d AS (
  SELECT delivery_id, origin_postal_code, destination_postal_code,
    CASE WHEN regexp_full_match(ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(ship_date AS DATE) END AS ship_date,
    CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(expected_delivery_date AS DATE) END AS expected_delivery_date,
    CASE WHEN regexp_full_match(actual_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(actual_delivery_date AS DATE) END AS actual_delivery_date,
    package_type,
    CASE WHEN regexp_full_match(weight_kg, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN CAST(regexp_extract(weight_kg, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS DOUBLE) END AS weight_kg,
    priority, status, carrier, customer_name, exported_at
  FROM delivery_raw
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY exported_at DESC, status DESC) AS rn FROM d)
WHERE rn = 1"""
