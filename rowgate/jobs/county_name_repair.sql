-- Lines with county names cut short restored from the registry's full names.
WITH names AS (SELECT county_number AS cn, list(DISTINCT county) AS full_names FROM stores
                 WHERE county IS NOT NULL AND county_number IS NOT NULL GROUP BY 1)
SELECT l.*, CASE
    WHEN l.county_number IS NULL THEN l.county
    WHEN l.county IS NULL THEN CASE WHEN len(n.full_names) = 1 THEN n.full_names[1] END
    WHEN len(list_filter(n.full_names, lambda x: starts_with(lower(x), lower(trim(l.county))))) = 1
      THEN list_filter(n.full_names, lambda x: starts_with(lower(x), lower(trim(l.county))))[1]
    ELSE l.county END AS county_fixed
FROM invoice_lines l LEFT JOIN names n ON l.county_number = n.cn
