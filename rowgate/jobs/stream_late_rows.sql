-- Lines arriving more than a week after their sale date, with the delay.
SELECT * FROM (SELECT *, CAST(datediff('day', coalesce(
    CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END), CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS delay_days FROM invoice_lines)
WHERE delay_days > 7
