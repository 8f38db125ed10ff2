-- Distance between the value shares of successive months of arrival, for every feed column.
WITH l AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS m FROM invoice_lines),
months AS (SELECT m, count(*) AS n, lag(m) OVER (ORDER BY m) AS pm FROM l GROUP BY m),
cells AS (SELECT m, unnest([{'c': 'invoice_and_item_number', 'v': CAST(invoice_and_item_number AS VARCHAR)}, {'c': 'date', 'v': CAST(date AS VARCHAR)}, {'c': 'store_number', 'v': CAST(store_number AS VARCHAR)}, {'c': 'store_name', 'v': CAST(store_name AS VARCHAR)}, {'c': 'address', 'v': CAST(address AS VARCHAR)}, {'c': 'city', 'v': CAST(city AS VARCHAR)}, {'c': 'zip_code', 'v': CAST(zip_code + 0.0 AS VARCHAR)}, {'c': 'store_location', 'v': CAST(store_location AS VARCHAR)}, {'c': 'county_number', 'v': CAST(county_number AS VARCHAR)}, {'c': 'county', 'v': CAST(county AS VARCHAR)}, {'c': 'category', 'v': CAST(category + 0.0 AS VARCHAR)}, {'c': 'category_name', 'v': CAST(category_name AS VARCHAR)}, {'c': 'vendor_number', 'v': CAST(vendor_number + 0.0 AS VARCHAR)}, {'c': 'vendor_name', 'v': CAST(vendor_name AS VARCHAR)}, {'c': 'item_number', 'v': CAST(item_number AS VARCHAR)}, {'c': 'item_description', 'v': CAST(item_description AS VARCHAR)}, {'c': 'pack', 'v': CAST(pack AS VARCHAR)}, {'c': 'bottle_volume_ml', 'v': CAST(bottle_volume_ml AS VARCHAR)}, {'c': 'state_bottle_cost', 'v': CAST(state_bottle_cost + 0.0 AS VARCHAR)}, {'c': 'state_bottle_retail', 'v': CAST(state_bottle_retail + 0.0 AS VARCHAR)}, {'c': 'bottles_sold', 'v': CAST(bottles_sold AS VARCHAR)}, {'c': 'sale_dollars', 'v': CAST(sale_dollars + 0.0 AS VARCHAR)}, {'c': 'volume_sold_liters', 'v': CAST(volume_sold_liters + 0.0 AS VARCHAR)}, {'c': 'volume_sold_gallons', 'v': CAST(volume_sold_gallons + 0.0 AS VARCHAR)}], recursive := true) FROM l),
counts AS (SELECT m, c, v, count(*) AS k FROM cells GROUP BY ALL),
pairs AS (SELECT a.m, a.pm, a.n, b.n AS pn FROM months a JOIN months b ON a.pm = b.m),
now AS (SELECT p.m, c, v, k FROM counts JOIN pairs p ON counts.m = p.m),
before AS (SELECT p.m, c, v, k FROM counts JOIN pairs p ON counts.m = p.pm),
met AS (SELECT coalesce(a.m, b.m) AS m, coalesce(a.c, b.c) AS c, coalesce(a.k, 0) AS k, coalesce(b.k, 0) AS pk
        FROM now a FULL JOIN before b ON a.m = b.m AND a.c = b.c AND a.v IS NOT DISTINCT FROM b.v)
SELECT m AS load_month, c AS column_name, pm AS previous_month, sum(abs(k / n - pk / pn)) / 2 AS distance,
       CAST(coalesce(sum(k) FILTER (WHERE pk = 0), 0) AS BIGINT) AS new_lines
FROM met JOIN pairs USING (m) GROUP BY ALL
