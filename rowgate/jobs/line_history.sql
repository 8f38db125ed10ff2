-- Versions of each published line with the time they held.
WITH applied AS (SELECT l.* FROM invoice_lines l WHERE l.batch_id IN (SELECT batch_id FROM load_batches WHERE lower(trim(status)) = 'committed')
    AND store_location IS NOT NULL AND invoice_and_item_number IS NOT NULL
    AND (date IS NULL OR regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AND NOT coalesce(sale_dollars < 0, false) AND NOT coalesce(bottles_sold < 1, false)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY invoice_and_item_number, loaded_at ORDER BY batch_id DESC, invoice_and_item_number DESC NULLS LAST, date DESC NULLS LAST, store_number DESC NULLS LAST, store_name DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, zip_code DESC NULLS LAST, store_location DESC NULLS LAST, county_number DESC NULLS LAST, county DESC NULLS LAST, category DESC NULLS LAST, category_name DESC NULLS LAST, vendor_number DESC NULLS LAST, vendor_name DESC NULLS LAST, item_number DESC NULLS LAST, item_description DESC NULLS LAST, pack DESC NULLS LAST, bottle_volume_ml DESC NULLS LAST, state_bottle_cost DESC NULLS LAST, state_bottle_retail DESC NULLS LAST, bottles_sold DESC NULLS LAST, sale_dollars DESC NULLS LAST, volume_sold_liters DESC NULLS LAST, volume_sold_gallons DESC NULLS LAST) AS place FROM applied),
marked AS (SELECT *, {'invoice_and_item_number': invoice_and_item_number, 'date': date, 'store_number': store_number, 'store_name': store_name, 'address': address, 'city': city, 'zip_code': zip_code, 'store_location': store_location, 'county_number': county_number, 'county': county, 'category': category, 'category_name': category_name, 'vendor_number': vendor_number, 'vendor_name': vendor_name, 'item_number': item_number, 'item_description': item_description, 'pack': pack, 'bottle_volume_ml': bottle_volume_ml, 'state_bottle_cost': state_bottle_cost, 'state_bottle_retail': state_bottle_retail, 'bottles_sold': bottles_sold, 'sale_dollars': sale_dollars, 'volume_sold_liters': volume_sold_liters, 'volume_sold_gallons': volume_sold_gallons} AS feed, lag({'invoice_and_item_number': invoice_and_item_number, 'date': date, 'store_number': store_number, 'store_name': store_name, 'address': address, 'city': city, 'zip_code': zip_code, 'store_location': store_location, 'county_number': county_number, 'county': county, 'category': category, 'category_name': category_name, 'vendor_number': vendor_number, 'vendor_name': vendor_name, 'item_number': item_number, 'item_description': item_description, 'pack': pack, 'bottle_volume_ml': bottle_volume_ml, 'state_bottle_cost': state_bottle_cost, 'state_bottle_retail': state_bottle_retail, 'bottles_sold': bottles_sold, 'sale_dollars': sale_dollars, 'volume_sold_liters': volume_sold_liters, 'volume_sold_gallons': volume_sold_gallons}) OVER (PARTITION BY invoice_and_item_number ORDER BY loaded_at) AS earlier FROM ranked WHERE place = 1),
versions AS (SELECT invoice_and_item_number, date, store_number, store_name, address, city, zip_code, store_location, county_number, county, category, category_name, vendor_number, vendor_name, item_number, item_description, pack, bottle_volume_ml, state_bottle_cost, state_bottle_retail, bottles_sold, sale_dollars, volume_sold_liters, volume_sold_gallons, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY invoice_and_item_number ORDER BY loaded_at) AS valid_to
             FROM marked WHERE earlier IS NULL OR earlier IS DISTINCT FROM feed)
SELECT * FROM versions
