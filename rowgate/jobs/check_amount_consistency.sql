-- Amounts off bottles sold times unit price by more than a cent.
WITH v AS (SELECT bottles_sold IS NOT NULL AND state_bottle_retail IS NOT NULL AND NOT isnan(state_bottle_retail)
                  AND sale_dollars IS NOT NULL AND NOT isnan(sale_dollars)
                  AND abs(sale_dollars - bottles_sold * state_bottle_retail) > 0.01 AS bad
           FROM invoice_lines)
SELECT 'check_amount_consistency' AS rule, count(*) AS checked_rows,
       count(*) FILTER (WHERE bad) AS violations, count(*) FILTER (WHERE bad) = 0 AS passed
FROM v
