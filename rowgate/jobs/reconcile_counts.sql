-- Input, good, bad and lost rows under both routing policies.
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
  FROM invoice_lines l, v), rep AS (SELECT invoice_and_item_number AS k FROM invoice_lines
             WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
tag AS (SELECT l.*, list_filter([
    CASE WHEN l.store_location IS NULL THEN 'check_store_location' END,
    CASE WHEN rep.k IS NOT NULL THEN 'check_unique_invoice' END,
    CASE WHEN l.invoice_and_item_number IS NULL THEN 'check_invoice_not_null' END,
    CASE WHEN l.date IS NOT NULL AND NOT regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'check_date_format' END,
    CASE WHEN l.sale_dollars < 0 THEN 'check_sale_dollars' END,
    CASE WHEN l.bottles_sold < 1 THEN 'check_bottles_sold' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM invoice_lines l LEFT JOIN rep ON l.invoice_and_item_number = rep.k),
c AS (SELECT (SELECT count(*) FROM invoice_lines) AS input_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (is_bad, any_failed) FROM t WHERE any_failed AND NOT is_bad
  UNION ALL SELECT * EXCLUDE (is_bad, any_failed) FROM t WHERE NOT any_failed)) AS cg, (SELECT count(*) FROM (SELECT * EXCLUDE (is_bad, any_failed) FROM t WHERE is_bad)) AS cb,
             (SELECT count(*) FROM tag WHERE len(failed_rules) = 0) AS sg,
             (SELECT count(*) FROM tag WHERE len(failed_rules) > 0) AS sb)
SELECT 'compat' AS policy, input_rows, cg AS good_rows, cb AS bad_rows, input_rows - cg - cb AS lost_rows FROM c
UNION ALL SELECT 'strict', input_rows, sg, sb, input_rows - sg - sb FROM c
