-- The five classic checks, each judged on the whole input, in declared order.
WITH n AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE store_location IS NULL) AS v1,
             count(*) FILTER (WHERE date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS v3,
             count(*) FILTER (WHERE sale_dollars < 0) AS v4,
             count(*) FILTER (WHERE bottles_sold < 1) AS v5
           FROM invoice_lines),
     k AS (SELECT invoice_and_item_number AS key, count(*) AS c FROM invoice_lines GROUP BY 1),
     u AS (SELECT CAST(coalesce(sum(c) FILTER (WHERE key IS NOT NULL AND c > 1), 0) AS BIGINT) AS v2 FROM k),
     r AS (SELECT 1 AS ordinal, 'check_store_location' AS rule, rows, v1 AS violations FROM n
           UNION ALL SELECT 2, 'check_unique_invoice', rows, v2 FROM n, u
           UNION ALL SELECT 3, 'check_date_format', rows, v3 FROM n
           UNION ALL SELECT 4, 'check_sale_dollars', rows, v4 FROM n
           UNION ALL SELECT 5, 'check_bottles_sold', rows, v5 FROM n)
SELECT ordinal, rule, rows AS checked_rows, violations, violations = 0 AS passed FROM r ORDER BY ordinal
