-- Strict-good lines with their sale month, as the partitioned table holds them.
WITH rep AS (SELECT invoice_and_item_number AS k FROM invoice_lines
             WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
tag AS (SELECT l.*, list_filter([
    CASE WHEN l.store_location IS NULL THEN 'check_store_location' END,
    CASE WHEN rep.k IS NOT NULL THEN 'check_unique_invoice' END,
    CASE WHEN l.invoice_and_item_number IS NULL THEN 'check_invoice_not_null' END,
    CASE WHEN l.date IS NOT NULL AND NOT regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'check_date_format' END,
    CASE WHEN l.sale_dollars < 0 THEN 'check_sale_dollars' END,
    CASE WHEN l.bottles_sold < 1 THEN 'check_bottles_sold' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM invoice_lines l LEFT JOIN rep ON l.invoice_and_item_number = rep.k)
SELECT * EXCLUDE (failed_rules),
  date_trunc('month', CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END) AS sale_month
FROM tag WHERE len(failed_rules) = 0
