-- Quarantined lines that pass a rule again once locations are filled and US dates are read.
WITH tagged AS (
WITH rep AS (SELECT invoice_and_item_number AS k FROM invoice_lines
             WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT l.*, list_filter([
    CASE WHEN l.store_location IS NULL THEN 'check_store_location' END,
    CASE WHEN rep.k IS NOT NULL THEN 'check_unique_invoice' END,
    CASE WHEN l.invoice_and_item_number IS NULL THEN 'check_invoice_not_null' END,
    CASE WHEN l.date IS NOT NULL AND NOT regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'check_date_format' END,
    CASE WHEN l.sale_dollars < 0 THEN 'check_sale_dollars' END,
    CASE WHEN l.bottles_sold < 1 THEN 'check_bottles_sold' END], lambda x: x IS NOT NULL) AS failed_rules
FROM invoice_lines l LEFT JOIN rep ON l.invoice_and_item_number = rep.k),
f AS (SELECT t.* REPLACE (coalesce(t.store_location, s.store_location) AS store_location),
        coalesce(CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END,
                 CASE WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END) AS day
      FROM tagged t LEFT JOIN stores s ON t.store_number = s.store_number WHERE len(failed_rules) > 0),
p AS (SELECT *, list_filter(failed_rules, lambda r: (r = 'check_store_location' AND store_location IS NOT NULL) OR (r = 'check_date_format' AND day IS NOT NULL)) AS passed_rules FROM f)
SELECT * EXCLUDE (failed_rules, day, passed_rules)
         REPLACE (CASE WHEN list_contains(passed_rules, 'check_date_format') THEN strftime(day, '%Y-%m-%d') ELSE date END AS date),
       passed_rules, list_filter(failed_rules, lambda r: NOT list_contains(passed_rules, r)) AS remaining_rules
FROM p WHERE len(passed_rules) > 0
