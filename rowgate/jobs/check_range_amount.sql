-- Lines with a negative sale amount (null and NaN pass).
SELECT 'check_sale_dollars' AS rule, count(*) AS checked_rows,
       count(*) FILTER (WHERE sale_dollars < 0) AS violations,
       count(*) FILTER (WHERE sale_dollars < 0) = 0 AS passed
FROM invoice_lines
