-- Lines and bad lines per UTC hour of arrival.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', loaded_at))) AS window_start, count(*) AS lines,
  count(*) FILTER (WHERE (store_location IS NULL OR invoice_and_item_number IS NULL
    OR coalesce(date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
    OR coalesce(sale_dollars < 0, false) OR coalesce(bottles_sold < 1, false))) AS bad_lines, count(*) FILTER (WHERE (store_location IS NULL OR invoice_and_item_number IS NULL
    OR coalesce(date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
    OR coalesce(sale_dollars < 0, false) OR coalesce(bottles_sold < 1, false))) / count(*) AS bad_share
FROM invoice_lines GROUP BY 1
