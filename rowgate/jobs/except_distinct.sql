-- Distinct lines equal to no line the five routing tests reject.
SELECT * FROM invoice_lines
EXCEPT
SELECT * FROM invoice_lines
WHERE coalesce(NOT (store_location IS NOT NULL), false)
   OR coalesce(NOT (invoice_and_item_number IS NOT NULL), false)
   OR coalesce(NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
   OR coalesce(NOT (sale_dollars >= 0), false)
   OR coalesce(NOT (bottles_sold >= 1), false)
