-- Dates that are not a real day written yyyy-MM-dd.
WITH v AS (SELECT date IS NOT NULL AND (NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR try_strptime(date, '%Y-%m-%d') IS NULL) AS bad FROM invoice_lines)
SELECT 'check_calendar_date' AS rule, count(*) AS checked_rows,
       count(*) FILTER (WHERE bad) AS violations, count(*) FILTER (WHERE bad) = 0 AS passed
FROM v
