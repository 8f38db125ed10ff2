-- Rows whose non-null invoice line number repeats, and how many numbers repeat.
WITH k AS (SELECT invoice_and_item_number AS key, count(*) AS c FROM invoice_lines GROUP BY 1)
SELECT 'check_unique_invoice' AS rule,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS checked_rows,
       CAST(coalesce(sum(c) FILTER (WHERE key IS NOT NULL AND c > 1), 0) AS BIGINT) AS violations,
       coalesce(sum(c) FILTER (WHERE key IS NOT NULL AND c > 1), 0) = 0 AS passed,
       count(*) FILTER (WHERE key IS NOT NULL AND c > 1) AS repeated_keys
FROM k
