"""The jobs about late, corrected and damaged weather rows restated as plain SQL over the landed tables."""

from galecast.plans.weather_sql import TYPED_WEATHER_SQL, date_sql

_VERSIONS = "row_number() OVER (PARTITION BY postal_code, date ORDER BY landed_at DESC, source_file DESC) AS rn"

RESTATED_MONTHLY_AVERAGES_SQL = f"""WITH {TYPED_WEATHER_SQL},
keyed AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start FROM typed WHERE postal_code IS NOT NULL AND date IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, {_VERSIONS} FROM keyed) WHERE rn = 1),
pub AS (SELECT * FROM (SELECT *, {_VERSIONS} FROM keyed
          WHERE epoch(landed_at) <= epoch(month_start + INTERVAL 1 MONTH + INTERVAL 1 DAY)) WHERE rn = 1),
c AS (SELECT cur.station_code, cur.month_start, count(*) AS current_days, avg(cur.temperature_avg) AS current_avg,
             count_if(pub.postal_code IS NULL OR pub.temperature_avg IS DISTINCT FROM cur.temperature_avg
                      OR pub.station_code IS DISTINCT FROM cur.station_code) AS restated_days
      FROM cur LEFT JOIN pub ON cur.postal_code = pub.postal_code AND cur.date = pub.date GROUP BY ALL),
p AS (SELECT station_code, month_start, count(*) AS published_days, avg(temperature_avg) AS published_avg FROM pub GROUP BY ALL)
SELECT CASE WHEN c.month_start IS NULL THEN p.station_code ELSE c.station_code END AS station_code,
       coalesce(c.month_start, p.month_start) AS month_start, coalesce(published_days, 0) AS published_days,
       coalesce(current_days, 0) AS current_days, published_avg, current_avg, coalesce(restated_days, 0) AS restated_days
FROM c FULL JOIN p ON c.month_start = p.month_start AND c.station_code IS NOT DISTINCT FROM p.station_code"""

REPAIR_WEATHER_KEYS_SQL = f"""WITH {TYPED_WEATHER_SQL},
raw AS (
  SELECT POSTAL_CODE AS code, trim(POSTAL_CODE, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare, {date_sql('date')} AS day,
         date AS text, source_file, landed_at, CASE WHEN regexp_full_match(trim(temperature_avg), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN CAST(trim(temperature_avg) AS DOUBLE) END AS temperature_avg
  FROM postal_daily_raw),
flagged AS (SELECT *, coalesce(regexp_full_match(code, '[0-9]{{5}}'), false) AND day IS NOT NULL AS sound FROM raw),
fixed AS (
  SELECT *, CASE WHEN regexp_full_match(bare, '[0-9]{{1,4}}') THEN lpad(bare, 5, '0')
                 WHEN regexp_full_match(bare, '[0-9]{{5}}(-[0-9]{{4}})?') THEN bare[:5] END AS postal_code,
         coalesce(day, CASE WHEN regexp_full_match(text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                            THEN TRY_CAST(text[7:10] || '-' || text[4:5] || '-' || text[1:2] AS DATE) END,
                  TRY_CAST(replace(regexp_extract(source_file, '/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '/', '-') AS DATE)) AS date
  FROM flagged WHERE NOT sound),
good AS (SELECT code AS postal_code, day AS date, max(landed_at) AS last_sound FROM flagged WHERE sound GROUP BY 1, 2),
best AS (SELECT *, count(*) OVER (PARTITION BY postal_code, date) AS repaired_rows,
                row_number() OVER (PARTITION BY postal_code, date ORDER BY landed_at DESC, source_file DESC, code DESC) AS rn
         FROM fixed WHERE postal_code IS NOT NULL AND date IS NOT NULL)
SELECT b.postal_code, b.date, b.repaired_rows, b.temperature_avg,
       CASE WHEN last_sound IS NULL THEN 'recovered' WHEN landed_at > last_sound THEN 'replaces' ELSE 'superseded' END AS outcome
FROM best b LEFT JOIN good g ON b.postal_code = g.postal_code AND b.date = g.date WHERE rn = 1"""
