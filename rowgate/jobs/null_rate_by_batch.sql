-- Per batch and feed column: lines, nulls and null share.
WITH b AS (SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE invoice_and_item_number IS NULL) AS n_invoice_and_item_number, count(*) FILTER (WHERE date IS NULL) AS n_date, count(*) FILTER (WHERE store_number IS NULL) AS n_store_number, count(*) FILTER (WHERE store_name IS NULL) AS n_store_name, count(*) FILTER (WHERE address IS NULL) AS n_address, count(*) FILTER (WHERE city IS NULL) AS n_city, count(*) FILTER (WHERE zip_code IS NULL) AS n_zip_code, count(*) FILTER (WHERE store_location IS NULL) AS n_store_location, count(*) FILTER (WHERE county_number IS NULL) AS n_county_number, count(*) FILTER (WHERE county IS NULL) AS n_county, count(*) FILTER (WHERE category IS NULL) AS n_category, count(*) FILTER (WHERE category_name IS NULL) AS n_category_name, count(*) FILTER (WHERE vendor_number IS NULL) AS n_vendor_number, count(*) FILTER (WHERE vendor_name IS NULL) AS n_vendor_name, count(*) FILTER (WHERE item_number IS NULL) AS n_item_number, count(*) FILTER (WHERE item_description IS NULL) AS n_item_description, count(*) FILTER (WHERE pack IS NULL) AS n_pack, count(*) FILTER (WHERE bottle_volume_ml IS NULL) AS n_bottle_volume_ml, count(*) FILTER (WHERE state_bottle_cost IS NULL) AS n_state_bottle_cost, count(*) FILTER (WHERE state_bottle_retail IS NULL) AS n_state_bottle_retail, count(*) FILTER (WHERE bottles_sold IS NULL) AS n_bottles_sold, count(*) FILTER (WHERE sale_dollars IS NULL) AS n_sale_dollars, count(*) FILTER (WHERE volume_sold_liters IS NULL) AS n_volume_sold_liters, count(*) FILTER (WHERE volume_sold_gallons IS NULL) AS n_volume_sold_gallons FROM invoice_lines GROUP BY 1)
SELECT batch_id, 'invoice_and_item_number' AS column_name, lines, n_invoice_and_item_number AS nulls, n_invoice_and_item_number / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'date' AS column_name, lines, n_date AS nulls, n_date / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'store_number' AS column_name, lines, n_store_number AS nulls, n_store_number / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'store_name' AS column_name, lines, n_store_name AS nulls, n_store_name / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'address' AS column_name, lines, n_address AS nulls, n_address / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'city' AS column_name, lines, n_city AS nulls, n_city / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'zip_code' AS column_name, lines, n_zip_code AS nulls, n_zip_code / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'store_location' AS column_name, lines, n_store_location AS nulls, n_store_location / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'county_number' AS column_name, lines, n_county_number AS nulls, n_county_number / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'county' AS column_name, lines, n_county AS nulls, n_county / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'category' AS column_name, lines, n_category AS nulls, n_category / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'category_name' AS column_name, lines, n_category_name AS nulls, n_category_name / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'vendor_number' AS column_name, lines, n_vendor_number AS nulls, n_vendor_number / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'vendor_name' AS column_name, lines, n_vendor_name AS nulls, n_vendor_name / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'item_number' AS column_name, lines, n_item_number AS nulls, n_item_number / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'item_description' AS column_name, lines, n_item_description AS nulls, n_item_description / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'pack' AS column_name, lines, n_pack AS nulls, n_pack / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'bottle_volume_ml' AS column_name, lines, n_bottle_volume_ml AS nulls, n_bottle_volume_ml / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'state_bottle_cost' AS column_name, lines, n_state_bottle_cost AS nulls, n_state_bottle_cost / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'state_bottle_retail' AS column_name, lines, n_state_bottle_retail AS nulls, n_state_bottle_retail / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'bottles_sold' AS column_name, lines, n_bottles_sold AS nulls, n_bottles_sold / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'sale_dollars' AS column_name, lines, n_sale_dollars AS nulls, n_sale_dollars / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'volume_sold_liters' AS column_name, lines, n_volume_sold_liters AS nulls, n_volume_sold_liters / lines AS null_share FROM b
UNION ALL SELECT batch_id, 'volume_sold_gallons' AS column_name, lines, n_volume_sold_gallons AS nulls, n_volume_sold_gallons / lines AS null_share FROM b
