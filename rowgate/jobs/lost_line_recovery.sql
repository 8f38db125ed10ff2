-- Missing invoice line numbers and the unnumbered lines that may be theirs.
WITH l AS (SELECT *, coalesce(
      CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(date), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(date), '%m/%d/%Y') AS DATE) END) AS sold FROM invoice_lines),
n AS (SELECT invoice_and_item_number AS number, left(invoice_and_item_number, 12) AS invoice, CAST(right(invoice_and_item_number, 3) AS INT) AS line, store_number, sold
      FROM l WHERE regexp_full_match(invoice_and_item_number, 'INV-[0-9]{11}')),
missing AS (SELECT invoice, invoice || lpad(CAST(k AS VARCHAR), 3, '0') AS number
            FROM (SELECT invoice, unnest(range(1, max(line))) AS k FROM n GROUP BY invoice) WHERE number NOT IN (SELECT number FROM n)),
c AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT date, store_number, store_name, address, city, zip_code, store_location, county_number, county, category, category_name, vendor_number, vendor_name, item_number, item_description, pack, bottle_volume_ml, state_bottle_cost, state_bottle_retail, bottles_sold, sale_dollars, volume_sold_liters, volume_sold_gallons, sold FROM l WHERE invoice_and_item_number IS NULL AND sold IS NOT NULL AND store_number IS NOT NULL)),
pairs AS (SELECT DISTINCT m.number, c.id FROM missing m JOIN n ON m.invoice = n.invoice JOIN c ON c.store_number = n.store_number AND c.sold = n.sold),
p AS (SELECT *, count(*) OVER (PARTITION BY number) AS candidates, count(*) OVER (PARTITION BY id) AS wanted FROM pairs),
s AS (SELECT number, any_value(candidates) AS candidates, max(CASE WHEN candidates = 1 AND wanted = 1 THEN id END) AS id FROM p GROUP BY number)
SELECT m.number AS invoice_and_item_number, c.date, c.store_number, c.store_name, c.address, c.city, c.zip_code, c.store_location, c.county_number, c.county, c.category, c.category_name, c.vendor_number, c.vendor_name, c.item_number, c.item_description, c.pack, c.bottle_volume_ml, c.state_bottle_cost, c.state_bottle_retail, c.bottles_sold, c.sale_dollars, c.volume_sold_liters, c.volume_sold_gallons, coalesce(s.candidates, 0) AS candidates,
       CASE WHEN s.candidates IS NULL THEN 'lost' WHEN s.id IS NOT NULL THEN 'restored' ELSE 'ambiguous' END AS status
FROM missing m LEFT JOIN s ON m.number = s.number LEFT JOIN c ON s.id = c.id
