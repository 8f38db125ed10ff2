-- Per batch: lines, dated lines, lines over a week late, and the longest delay.
WITH d AS (SELECT batch_id, datediff('day', coalesce(
    CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END), CAST(timezone('UTC', loaded_at) AS DATE)) AS delay FROM invoice_lines)
SELECT batch_id, count(*) AS lines, count(delay) AS dated_lines, count(*) FILTER (WHERE delay > 7) AS late_lines,
       CAST(max(delay) AS INTEGER) AS max_delay_days FROM d GROUP BY 1
