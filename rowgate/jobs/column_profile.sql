-- Per column: non-null values, nulls, distinct values and blank strings.
SELECT 1 AS position, 'invoice_and_item_number' AS column_name, count(invoice_and_item_number) AS non_null, count(*) - count(invoice_and_item_number) AS nulls, count(DISTINCT invoice_and_item_number) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(invoice_and_item_number, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 2 AS position, 'date' AS column_name, count(date) AS non_null, count(*) - count(date) AS nulls, count(DISTINCT date) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(date, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 3 AS position, 'store_number' AS column_name, count(store_number) AS non_null, count(*) - count(store_number) AS nulls, count(DISTINCT store_number) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 4 AS position, 'store_name' AS column_name, count(store_name) AS non_null, count(*) - count(store_name) AS nulls, count(DISTINCT store_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(store_name, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 5 AS position, 'address' AS column_name, count(address) AS non_null, count(*) - count(address) AS nulls, count(DISTINCT address) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(address, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 6 AS position, 'city' AS column_name, count(city) AS non_null, count(*) - count(city) AS nulls, count(DISTINCT city) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(city, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 7 AS position, 'zip_code' AS column_name, count(zip_code) AS non_null, count(*) - count(zip_code) AS nulls, count(DISTINCT CASE WHEN isnan(zip_code) THEN 'NaN' ELSE CAST(zip_code + 0.0 AS VARCHAR) END) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 8 AS position, 'store_location' AS column_name, count(store_location) AS non_null, count(*) - count(store_location) AS nulls, count(DISTINCT store_location) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(store_location, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 9 AS position, 'county_number' AS column_name, count(county_number) AS non_null, count(*) - count(county_number) AS nulls, count(DISTINCT county_number) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 10 AS position, 'county' AS column_name, count(county) AS non_null, count(*) - count(county) AS nulls, count(DISTINCT county) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(county, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 11 AS position, 'category' AS column_name, count(category) AS non_null, count(*) - count(category) AS nulls, count(DISTINCT CASE WHEN isnan(category) THEN 'NaN' ELSE CAST(category + 0.0 AS VARCHAR) END) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 12 AS position, 'category_name' AS column_name, count(category_name) AS non_null, count(*) - count(category_name) AS nulls, count(DISTINCT category_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(category_name, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 13 AS position, 'vendor_number' AS column_name, count(vendor_number) AS non_null, count(*) - count(vendor_number) AS nulls, count(DISTINCT CASE WHEN isnan(vendor_number) THEN 'NaN' ELSE CAST(vendor_number + 0.0 AS VARCHAR) END) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 14 AS position, 'vendor_name' AS column_name, count(vendor_name) AS non_null, count(*) - count(vendor_name) AS nulls, count(DISTINCT vendor_name) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(vendor_name, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 15 AS position, 'item_number' AS column_name, count(item_number) AS non_null, count(*) - count(item_number) AS nulls, count(DISTINCT item_number) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 16 AS position, 'item_description' AS column_name, count(item_description) AS non_null, count(*) - count(item_description) AS nulls, count(DISTINCT item_description) AS distinct_values, count(*) FILTER (WHERE regexp_full_match(item_description, '\s*')) AS blank_strings FROM invoice_lines
UNION ALL SELECT 17 AS position, 'pack' AS column_name, count(pack) AS non_null, count(*) - count(pack) AS nulls, count(DISTINCT pack) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 18 AS position, 'bottle_volume_ml' AS column_name, count(bottle_volume_ml) AS non_null, count(*) - count(bottle_volume_ml) AS nulls, count(DISTINCT bottle_volume_ml) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 19 AS position, 'state_bottle_cost' AS column_name, count(state_bottle_cost) AS non_null, count(*) - count(state_bottle_cost) AS nulls, count(DISTINCT CASE WHEN isnan(state_bottle_cost) THEN 'NaN' ELSE CAST(state_bottle_cost + 0.0 AS VARCHAR) END) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 20 AS position, 'state_bottle_retail' AS column_name, count(state_bottle_retail) AS non_null, count(*) - count(state_bottle_retail) AS nulls, count(DISTINCT CASE WHEN isnan(state_bottle_retail) THEN 'NaN' ELSE CAST(state_bottle_retail + 0.0 AS VARCHAR) END) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 21 AS position, 'bottles_sold' AS column_name, count(bottles_sold) AS non_null, count(*) - count(bottles_sold) AS nulls, count(DISTINCT bottles_sold) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 22 AS position, 'sale_dollars' AS column_name, count(sale_dollars) AS non_null, count(*) - count(sale_dollars) AS nulls, count(DISTINCT CASE WHEN isnan(sale_dollars) THEN 'NaN' ELSE CAST(sale_dollars + 0.0 AS VARCHAR) END) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 23 AS position, 'volume_sold_liters' AS column_name, count(volume_sold_liters) AS non_null, count(*) - count(volume_sold_liters) AS nulls, count(DISTINCT CASE WHEN isnan(volume_sold_liters) THEN 'NaN' ELSE CAST(volume_sold_liters + 0.0 AS VARCHAR) END) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 24 AS position, 'volume_sold_gallons' AS column_name, count(volume_sold_gallons) AS non_null, count(*) - count(volume_sold_gallons) AS nulls, count(DISTINCT CASE WHEN isnan(volume_sold_gallons) THEN 'NaN' ELSE CAST(volume_sold_gallons + 0.0 AS VARCHAR) END) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 25 AS position, 'batch_id' AS column_name, count(batch_id) AS non_null, count(*) - count(batch_id) AS nulls, count(DISTINCT batch_id) AS distinct_values, 0 AS blank_strings FROM invoice_lines
UNION ALL SELECT 26 AS position, 'loaded_at' AS column_name, count(loaded_at) AS non_null, count(*) - count(loaded_at) AS nulls, count(DISTINCT loaded_at) AS distinct_values, 0 AS blank_strings FROM invoice_lines
