-- Dates not shaped yyyy-MM-dd as a whole.
SELECT 'check_date_format' AS rule, count(*) AS checked_rows,
       count(*) FILTER (WHERE date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS violations,
       count(*) FILTER (WHERE date IS NOT NULL AND NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) = 0 AS passed
FROM invoice_lines
