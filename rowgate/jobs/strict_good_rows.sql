-- Lines breaking none of the six strict rules, copies kept.
WITH rep AS (SELECT invoice_and_item_number AS k FROM invoice_lines
             WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT l.* FROM invoice_lines l LEFT JOIN rep ON l.invoice_and_item_number = rep.k
WHERE rep.k IS NULL AND l.store_location IS NOT NULL AND l.invoice_and_item_number IS NOT NULL
  AND (l.date IS NULL OR regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
  AND NOT coalesce(l.sale_dollars < 0, false) AND NOT coalesce(l.bottles_sold < 1, false)
