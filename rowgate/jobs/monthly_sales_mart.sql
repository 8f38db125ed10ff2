-- Strictly good lines by sale month, registered county and registered category.
WITH good AS (
WITH rep AS (SELECT invoice_and_item_number AS k FROM invoice_lines
             WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT l.* FROM invoice_lines l LEFT JOIN rep ON l.invoice_and_item_number = rep.k
WHERE rep.k IS NULL AND l.store_location IS NOT NULL AND l.invoice_and_item_number IS NOT NULL
  AND (l.date IS NULL OR regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
  AND NOT coalesce(l.sale_dollars < 0, false) AND NOT coalesce(l.bottles_sold < 1, false))
SELECT CAST(date_trunc('month', try_strptime(g.date, '%Y-%m-%d')) AS DATE) AS sale_month, s.county, p.category_name,
       count(*) AS lines, count(DISTINCT g.store_number) AS stores, CAST(coalesce(sum(g.bottles_sold), 0) AS BIGINT) AS bottles,
       coalesce(sum(g.sale_dollars) FILTER (WHERE NOT isnan(g.sale_dollars)), 0) AS sales,
       coalesce(sum(g.volume_sold_liters) FILTER (WHERE NOT isnan(g.volume_sold_liters)), 0) AS liters
FROM good g LEFT JOIN stores s ON g.store_number = s.store_number LEFT JOIN products p ON g.item_number = p.item_number
GROUP BY ALL
