"""The latest-version and daily-series jobs restated as plain SQL over the landed tables."""

from galecast.plans.weather_sql import TYPED_WEATHER_SQL, VIEW_COLUMNS_SQL, date_sql

LATEST_SQL = f"""{TYPED_WEATHER_SQL},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY postal_code, date ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM typed WHERE postal_code IS NOT NULL AND date IS NOT NULL
  ) WHERE rn = 1
)"""

POSTAL_DAILY_LATEST_SQL = f"WITH {LATEST_SQL} SELECT {VIEW_COLUMNS_SQL}, source_file, landed_at FROM latest"

ROLLING_TEMPERATURE_7D_SQL = f"""WITH {LATEST_SQL}
SELECT a.postal_code, a.date, a.temperature_avg,
       (SELECT avg(b.temperature_avg) FROM latest b WHERE b.postal_code = a.postal_code
          AND b.date BETWEEN a.date - 6 AND a.date) AS avg_7d,
       (SELECT count(b.temperature_avg) FROM latest b WHERE b.postal_code = a.postal_code
          AND b.date BETWEEN a.date - 6 AND a.date) AS values_7d
FROM latest a"""

HEAT_WAVE_RUNS_SQL = f"""WITH {LATEST_SQL},
hot AS (SELECT postal_code, date, temperature_max FROM latest WHERE (temperature_avg - 32) * 5 / 9 > 30),
isl AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY postal_code ORDER BY date) AS INTEGER) AS g FROM hot)
SELECT postal_code, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       max((temperature_max - 32) * 5 / 9) AS peak_c
FROM isl GROUP BY postal_code, g HAVING count(*) >= 3"""

TEMPERATURE_ANOMALIES_SQL = f"""WITH {LATEST_SQL},
v AS (SELECT postal_code, date, temperature_avg FROM latest WHERE temperature_avg IS NOT NULL),
s AS (SELECT postal_code, avg(temperature_avg) AS m, stddev_samp(temperature_avg) AS sd, count(*) AS n
      FROM v GROUP BY postal_code)
SELECT v.postal_code, v.date, v.temperature_avg, s.m AS mean_temperature, s.sd AS stddev_temperature,
       (v.temperature_avg - s.m) / s.sd AS z
FROM v JOIN s USING (postal_code)
WHERE s.n >= 2 AND s.sd > 0 AND abs((v.temperature_avg - s.m) / s.sd) > 3"""

CONDITION_TRANSITIONS_SQL = f"""WITH {LATEST_SQL},
p AS (
  SELECT a.phrase_short AS from_condition, b.phrase_short AS to_condition
  FROM latest a JOIN latest b ON a.postal_code = b.postal_code AND b.date = a.date + 1
  WHERE a.phrase_short IS NOT NULL AND b.phrase_short IS NOT NULL
),
c AS (SELECT from_condition, to_condition, count(*) AS transitions FROM p GROUP BY 1, 2)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_condition) AS share FROM c"""

TOP_WET_POSTAL_CODES_SQL = f"""WITH {LATEST_SQL},
t AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, postal_code, sum(rain_lwe_total) AS rain_total
      FROM latest WHERE rain_lwe_total IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY rain_total DESC, postal_code) AS rank FROM t)
SELECT month_start, CAST(rank AS INTEGER) AS rank, postal_code, rain_total FROM r WHERE rank <= 5"""

DUPLICATE_OBSERVATIONS_SQL = f"""WITH {TYPED_WEATHER_SQL},
k AS (
  SELECT POSTAL_CODE AS postal_code, {date_sql('date')} AS date, source_file,
         list_value(*COLUMNS(* EXCLUDE (source_file, landed_at))) AS v
  FROM postal_daily_raw
)
SELECT postal_code, date, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT v) > 1 AS conflicting
FROM k WHERE postal_code IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

# After each month of arrivals: the newest row so far of each postal code and day.
MERGE_LANDED_MONTHS_SQL = f"""WITH {TYPED_WEATHER_SQL},
a AS (SELECT *, CAST(date_trunc('month', landed_at) AS DATE) AS m, postal_code IS NOT NULL AND date IS NOT NULL AS keyed FROM typed),
months AS (SELECT m, count(*) AS arrived_rows FROM a GROUP BY m),
firsts AS (SELECT postal_code, date, min(m) AS m FROM a WHERE keyed GROUP BY 1, 2),
keys AS (SELECT DISTINCT postal_code, date, m FROM a WHERE keyed),
newest AS (
  SELECT months.m, k.temperature_avg FROM months JOIN a k ON k.m <= months.m AND k.keyed
  QUALIFY row_number() OVER (PARTITION BY months.m, postal_code, date ORDER BY landed_at DESC, source_file DESC) = 1
)
SELECT months.m AS landing_month, arrived_rows,
       (SELECT count(*) FROM firsts f WHERE f.m = months.m) AS inserted,
       (SELECT count(*) FROM keys k JOIN firsts f USING (postal_code, date) WHERE k.m = months.m AND f.m < k.m) AS replaced,
       (SELECT count(*) FROM newest n WHERE n.m = months.m) AS table_rows,
       (SELECT avg(temperature_avg) FROM newest n WHERE n.m = months.m) AS avg_temperature
FROM months"""
