-- Lines with unregistered numbers, and the one registry row that their printed details name.
WITH s AS (SELECT lower(nullif(trim(regexp_replace(nfc_normalize(store_name), '[\s\x{00A0}]+', ' ', 'g')), '')) AS a, lower(nullif(trim(regexp_replace(nfc_normalize(address), '[\s\x{00A0}]+', ' ', 'g')), '')) AS b, lower(nullif(trim(regexp_replace(nfc_normalize(city), '[\s\x{00A0}]+', ' ', 'g')), '')) AS c, min(store_number) AS number
           FROM stores GROUP BY ALL HAVING count(*) = 1),
p AS (SELECT lower(nullif(trim(regexp_replace(nfc_normalize(item_description), '[\s\x{00A0}]+', ' ', 'g')), '')) AS a, vendor_number AS b, pack AS c, bottle_volume_ml AS d, min(item_number) AS number
      FROM products GROUP BY ALL HAVING count(*) = 1),
l AS (SELECT *, NOT coalesce(store_number IN (SELECT store_number FROM stores), false) AS no_store,
        NOT coalesce(item_number IN (SELECT item_number FROM products), false) AS no_item FROM invoice_lines)
SELECT l.* EXCLUDE (no_store, no_item), s.number AS matched_store_number, p.number AS matched_item_number
FROM l LEFT JOIN s ON no_store AND lower(nullif(trim(regexp_replace(nfc_normalize(store_name), '[\s\x{00A0}]+', ' ', 'g')), '')) = s.a AND lower(nullif(trim(regexp_replace(nfc_normalize(address), '[\s\x{00A0}]+', ' ', 'g')), '')) = s.b AND lower(nullif(trim(regexp_replace(nfc_normalize(city), '[\s\x{00A0}]+', ' ', 'g')), '')) = s.c
LEFT JOIN p ON no_item AND lower(nullif(trim(regexp_replace(nfc_normalize(item_description), '[\s\x{00A0}]+', ' ', 'g')), '')) = p.a AND vendor_number = p.b AND pack = p.c AND bottle_volume_ml = p.d
WHERE no_store OR no_item
