-- Per strict rule: violations before and after filling locations from the registry, and rescued lines.
WITH rep AS (SELECT invoice_and_item_number AS k FROM invoice_lines
             WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
reg AS (SELECT store_number AS sn, store_location AS loc FROM stores WHERE store_location IS NOT NULL),
b AS (SELECT l.store_location IS NULL AS loc_before, coalesce(l.store_location, reg.loc) IS NULL AS loc_after,
             rep.k IS NOT NULL AS v2, l.invoice_and_item_number IS NULL AS v3,
             coalesce(l.date IS NOT NULL AND NOT regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) AS v4,
             coalesce(l.sale_dollars < 0, false) AS v5, coalesce(l.bottles_sold < 1, false) AS v6
      FROM invoice_lines l LEFT JOIN rep ON l.invoice_and_item_number = rep.k LEFT JOIN reg ON l.store_number = reg.sn),
s AS (SELECT count(*) FILTER (WHERE loc_before) AS b1, count(*) FILTER (WHERE loc_after) AS a1,
             count(*) FILTER (WHERE v2) AS c2, count(*) FILTER (WHERE v3) AS c3, count(*) FILTER (WHERE v4) AS c4,
             count(*) FILTER (WHERE v5) AS c5, count(*) FILTER (WHERE v6) AS c6,
             count(*) FILTER (WHERE (loc_before OR v2 OR v3 OR v4 OR v5 OR v6)
                              AND NOT (loc_after OR v2 OR v3 OR v4 OR v5 OR v6)) AS rescued FROM b)
SELECT 1 AS ordinal, 'check_store_location' AS rule, b1 AS violations_before, a1 AS violations_after, rescued AS lines_rescued FROM s
UNION ALL SELECT 2, 'check_unique_invoice', c2, c2, rescued FROM s
UNION ALL SELECT 3, 'check_invoice_not_null', c3, c3, rescued FROM s
UNION ALL SELECT 4, 'check_date_format', c4, c4, rescued FROM s
UNION ALL SELECT 5, 'check_sale_dollars', c5, c5, rescued FROM s
UNION ALL SELECT 6, 'check_bottles_sold', c6, c6, rescued FROM s
