"""The landing-folder jobs restated as plain SQL over the landed tables."""

LANDING_FILE_INVENTORY_SQL = r"""WITH f AS (
  SELECT path, length, content,
         CASE WHEN regexp_extract(path, '[^/]*$') LIKE '%.%'
              THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\.([^.]*)$', 1)) ELSE '' END AS ext
  FROM landing_files
),
o AS (SELECT min(path) AS p FROM f GROUP BY content)
SELECT ext AS extension, count(*) AS files, sum(length)::BIGINT AS total_bytes,
       count(CASE WHEN length = 0 THEN 1 END) AS empty_files, count(*) - count(o.p) AS duplicate_files
FROM f LEFT JOIN o ON f.path = o.p GROUP BY ext"""

READ_BINARY_FILES_SQL = r"""SELECT path, modification_time, length, content FROM landing_files
WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), '[^/]*\.pdf')"""
