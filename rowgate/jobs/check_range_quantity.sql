-- Lines selling fewer than one bottle (null passes).
SELECT 'check_bottles_sold' AS rule, count(*) AS checked_rows,
       count(*) FILTER (WHERE bottles_sold < 1) AS violations,
       count(*) FILTER (WHERE bottles_sold < 1) = 0 AS passed
FROM invoice_lines
