-- Rows a quarantine folder holds after the classic bad rows replace it.
WITH v AS (SELECT
    count(*) FILTER (WHERE store_location IS NULL) > 0 AS f1,
    (SELECT count(*) FROM (SELECT invoice_and_item_number FROM invoice_lines
       WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) > 0 AS f2,
    count(*) FILTER (WHERE date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) > 0 AS f3,
    count(*) FILTER (WHERE sale_dollars < 0) > 0 AS f4,
    count(*) FILTER (WHERE bottles_sold < 1) > 0 AS f5
  FROM invoice_lines),
t AS (SELECT l.*,
    ((v.f1 AND l.store_location IS NULL)
     OR (v.f2 AND l.invoice_and_item_number IS NULL)
     OR (v.f3 AND coalesce(NOT regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false))
     OR (v.f4 AND coalesce(l.sale_dollars < 0, false))
     OR (v.f5 AND coalesce(l.bottles_sold < 1, false))) AS is_bad,
    (v.f1 OR v.f2 OR v.f3 OR v.f4 OR v.f5) AS any_failed
  FROM invoice_lines l, v)
SELECT * EXCLUDE (is_bad, any_failed) FROM t WHERE is_bad
