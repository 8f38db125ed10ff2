-- Per batch: rows the row tests reject and whether a quarantine folder was written.
SELECT batch_id, count(*) FILTER (WHERE (store_location IS NULL OR invoice_and_item_number IS NULL
    OR coalesce(date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
    OR coalesce(sale_dollars < 0, false) OR coalesce(bottles_sold < 1, false))) AS bad_rows, count(*) FILTER (WHERE (store_location IS NULL OR invoice_and_item_number IS NULL
    OR coalesce(date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
    OR coalesce(sale_dollars < 0, false) OR coalesce(bottles_sold < 1, false))) > 0 AS written FROM invoice_lines GROUP BY 1
