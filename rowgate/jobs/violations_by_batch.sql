-- Per batch: lines, counts of each kind of violation, and bad lines.
WITH rep AS (SELECT invoice_and_item_number AS k FROM invoice_lines WHERE invoice_and_item_number IS NOT NULL
             GROUP BY 1 HAVING count(*) > 1),
f AS (SELECT l.batch_id, l.store_location IS NULL AS a, l.invoice_and_item_number IS NULL AS b,
      coalesce(l.date IS NOT NULL AND NOT regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS c,
      coalesce(l.sale_dollars < 0, false) AS d, coalesce(l.bottles_sold < 1, false) AS e, rep.k IS NOT NULL AS r
      FROM invoice_lines l LEFT JOIN rep ON l.invoice_and_item_number = rep.k)
SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE a) AS null_location, count(*) FILTER (WHERE b) AS null_key,
  count(*) FILTER (WHERE c) AS bad_date, count(*) FILTER (WHERE d) AS negative_amount,
  count(*) FILTER (WHERE e) AS low_quantity, count(*) FILTER (WHERE r) AS repeated_key,
  count(*) FILTER (WHERE a OR b OR c OR d OR e OR r) AS bad_lines
FROM f GROUP BY 1
