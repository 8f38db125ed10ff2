-- Products whose lines carry a unit price off the registry price.
WITH j AS (SELECT l.item_number, l.state_bottle_retail AS p, r.state_bottle_retail AS rp FROM invoice_lines l
             JOIN products r ON l.item_number = r.item_number
             WHERE l.state_bottle_retail IS NOT NULL AND NOT isnan(l.state_bottle_retail))
SELECT item_number, count(*) AS lines, count(*) FILTER (WHERE abs(p - rp) > 0.005) AS drifted_lines,
       any_value(rp) AS registry_price, min(p) AS min_line_price, max(p) AS max_line_price
FROM j GROUP BY 1 HAVING count(*) FILTER (WHERE abs(p - rp) > 0.005) > 0
