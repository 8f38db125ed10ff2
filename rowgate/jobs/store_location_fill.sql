-- Lines with missing locations filled from the registry, and where each came from.
WITH r AS (SELECT store_number AS sn, store_location AS loc FROM stores WHERE store_location IS NOT NULL)
SELECT l.* REPLACE (coalesce(l.store_location, r.loc) AS store_location),
       CASE WHEN l.store_location IS NOT NULL THEN 'line' WHEN r.loc IS NOT NULL THEN 'registry' END AS location_source
FROM invoice_lines l LEFT JOIN r ON l.store_number = r.sn
