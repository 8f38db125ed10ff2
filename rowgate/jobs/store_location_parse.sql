-- Distinct POINT texts as longitude and latitude, with validity and line counts.
WITH d AS (SELECT store_location, count(*) AS lines FROM invoice_lines WHERE store_location IS NOT NULL GROUP BY 1),
p AS (SELECT *, regexp_full_match(trim(store_location), '(?i)POINT *\(([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) +([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\)') AS ok FROM d)
SELECT store_location,
  CASE WHEN ok THEN CAST(regexp_extract(trim(store_location), '(?i)POINT *\(([^ )]+) +([^ )]+)\)', 1) AS DOUBLE) END AS lon,
  CASE WHEN ok THEN CAST(regexp_extract(trim(store_location), '(?i)POINT *\(([^ )]+) +([^ )]+)\)', 2) AS DOUBLE) END AS lat,
  coalesce(ok AND CAST(regexp_extract(trim(store_location), '(?i)POINT *\(([^ )]+) +([^ )]+)\)', 1) AS DOUBLE) BETWEEN -180 AND 180
     AND CAST(regexp_extract(trim(store_location), '(?i)POINT *\(([^ )]+) +([^ )]+)\)', 2) AS DOUBLE) BETWEEN -90 AND 90, false) AS valid,
  lines
FROM p
