-- Invoice numbers on more than one line: rows, versions, batches and arrival span.
SELECT invoice_and_item_number, count(*) AS rows, count(DISTINCT (invoice_and_item_number, date, store_number, store_name, address, city, zip_code, store_location, county_number, county, category, category_name, vendor_number, vendor_name, item_number, item_description, pack, bottle_volume_ml, state_bottle_cost, state_bottle_retail, bottles_sold, sale_dollars, volume_sold_liters, volume_sold_gallons)) AS versions,
       count(DISTINCT batch_id) AS batches, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM invoice_lines WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1
