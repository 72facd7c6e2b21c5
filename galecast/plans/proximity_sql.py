"""The proximity jobs restated as plain SQL (brute force over all pairs, fine for small test tables)."""

from galecast.plans.heat_sql import haversine_sql
from galecast.plans.logistics_sql import RISK_SQL, TYPED_DELIVERIES_SQL
from galecast.plans.weather_sql import TYPED_WEATHER_SQL

_POINTS_SQL = """cnt AS (SELECT postal_code, latitude, longitude, count(*) AS n FROM typed
        WHERE postal_code IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3),
pts AS (SELECT postal_code, latitude, longitude FROM (
          SELECT *, row_number() OVER (PARTITION BY postal_code ORDER BY n DESC, latitude, longitude) AS rn FROM cnt)
        WHERE rn = 1)"""

POINTS_SQL = f"{TYPED_WEATHER_SQL},\n{_POINTS_SQL}"

DELIVERY_ROUTE_DISTANCE_SQL = f"""WITH {POINTS_SQL}, {TYPED_DELIVERIES_SQL}
SELECT d.delivery_id, d.origin_postal_code, d.destination_postal_code,
       {haversine_sql('o.latitude', 'o.longitude', 't.latitude', 't.longitude')} / 1000.0 AS distance_km
FROM deliv d LEFT JOIN pts o ON d.origin_postal_code = o.postal_code
LEFT JOIN pts t ON d.destination_postal_code = t.postal_code"""

NEAREST_STATION_FOR_DELIVERY_SQL = f"""WITH {POINTS_SQL},
st AS (SELECT DISTINCT station_code, latitude, longitude FROM typed
       WHERE station_code IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
dest AS (SELECT DISTINCT destination_postal_code FROM delivery_raw),
c AS (SELECT d.destination_postal_code, s.station_code,
             {haversine_sql('p.latitude', 'p.longitude', 's.latitude', 's.longitude')} AS dist
      FROM dest d JOIN pts p ON d.destination_postal_code = p.postal_code, st s),
m AS (SELECT destination_postal_code, station_code, min(dist) AS dist FROM c GROUP BY 1, 2)
SELECT destination_postal_code, station_code, dist / 1000.0 AS distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY destination_postal_code ORDER BY dist, station_code) AS rn FROM m)
WHERE rn = 1"""

POSTAL_PAIRS_NEARBY_SQL = f"""WITH {POINTS_SQL}
SELECT a.postal_code AS postal_a, b.postal_code AS postal_b,
       {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} / 1000.0 AS distance_km
FROM pts a, pts b
WHERE a.postal_code < b.postal_code
  AND {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 10000"""

_PATH = {
    axis: f"(sin((1 - f) * d) / sin(d) * {start} + sin(f * d) / sin(d) * {end})"
    for axis, start, end in (
        ("x", "cos(radians(la1)) * cos(radians(lo1))", "cos(radians(la2)) * cos(radians(lo2))"),
        ("y", "cos(radians(la1)) * sin(radians(lo1))", "cos(radians(la2)) * sin(radians(lo2))"),
        ("z", "sin(radians(la1))", "sin(radians(la2))"),
    )
}

TRANSIT_WEATHER_RISK_SQL = f"""WITH {RISK_SQL}, {_POINTS_SQL},
cur AS (SELECT * FROM deliv QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY exported_at DESC, status DESC NULLS LAST) = 1),
way AS (
  SELECT c.delivery_id, c.package_type, o.latitude AS la1, o.longitude AS lo1, t.latitude AS la2, t.longitude AS lo2,
         {haversine_sql('o.latitude', 'o.longitude', 't.latitude', 't.longitude')} / 6371008.8 AS d, CAST(g.day AS DATE) AS date,
         CASE WHEN ship_date = expected_delivery_date THEN 1.0
              ELSE (CAST(g.day AS DATE) - ship_date) / (expected_delivery_date - ship_date) END AS f
  FROM cur c JOIN pts o ON c.origin_postal_code = o.postal_code JOIN pts t ON c.destination_postal_code = t.postal_code,
       LATERAL (SELECT unnest(generate_series(ship_date, expected_delivery_date, INTERVAL 1 DAY)) AS day) g
  WHERE ship_date <= expected_delivery_date AND c.package_type IN (SELECT package_type FROM lim)),
places AS (
  SELECT *, CASE WHEN d = 0 THEN la2 ELSE degrees(atan2({_PATH['z']}, sqrt(pow({_PATH['x']}, 2) + pow({_PATH['y']}, 2)))) END AS la,
         CASE WHEN d = 0 THEN lo2 ELSE degrees(atan2({_PATH['y']}, {_PATH['x']})) END AS lo
  FROM way),
reporting AS (SELECT w.*, p.latitude AS plat, p.longitude AS plon FROM wl w JOIN pts p ON w.postal_code = p.postal_code),
near AS (
  SELECT p.delivery_id, p.date, w.postal_code, p.package_type, w.* EXCLUDE (postal_code, date),
         round({haversine_sql('p.la', 'p.lo', 'w.plat', 'w.plon')}) AS away
  FROM places p JOIN reporting w ON p.date = w.date
  WHERE round({haversine_sql('p.la', 'p.lo', 'w.plat', 'w.plon')}) <= 100000
  QUALIFY row_number() OVER (PARTITION BY p.delivery_id, p.date ORDER BY away, w.postal_code) = 1),
bad AS (
  SELECT n.delivery_id, n.date, coalesce(n.temperature_max > l.max_temperature, false) OR coalesce(n.temperature_min < l.min_temperature, false)
         OR coalesce(n.wind_gust_max > l.max_wind_gust, false) OR coalesce(n.precipitation_probability > l.max_precipitation_probability, false)
         OR coalesce(n.snow_probability > l.max_snow_probability, false) OR coalesce(n.ice_probability > l.max_ice_probability, false)
         OR coalesce(n.humidity_relative_max > l.humidity_relative_max, false) AS broken
  FROM near n JOIN lim l ON n.package_type = l.package_type)
SELECT p.delivery_id, count(*) AS transit_days, count(b.date) AS known_days, count_if(b.broken) AS risk_days,
       min(CASE WHEN b.broken THEN b.date END) AS first_risk_date
FROM places p LEFT JOIN bad b ON p.delivery_id = b.delivery_id AND p.date = b.date GROUP BY 1"""
