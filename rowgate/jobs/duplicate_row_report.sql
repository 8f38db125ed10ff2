-- Distinct lines occurring more than once, with their number of copies.
SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
