-- Lines with the sale date read as a real date and the layout found.
SELECT *, coalesce(
    CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END) AS sale_date,
  CASE WHEN date IS NULL THEN 'null'
       WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(trim(date), '%Y-%m-%d') IS NOT NULL THEN 'iso'
       WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(trim(date), '%m/%d/%Y') IS NOT NULL THEN 'us'
       ELSE 'invalid' END AS date_status
FROM invoice_lines
