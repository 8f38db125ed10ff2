-- Lines lacking a store location.
SELECT 'check_store_location' AS rule, count(*) AS checked_rows,
       count(*) FILTER (WHERE store_location IS NULL) AS violations,
       count(*) FILTER (WHERE store_location IS NULL) = 0 AS passed
FROM invoice_lines
