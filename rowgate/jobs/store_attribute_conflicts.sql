-- Registered stores whose lines print another name, address or city.
WITH j AS (SELECT l.store_number,
    coalesce(upper(trim(regexp_replace(l.store_name, '\s+', ' ', 'g'))) <> upper(trim(regexp_replace(s.store_name, '\s+', ' ', 'g'))), true) AS nm,
    coalesce(upper(trim(regexp_replace(l.address, '\s+', ' ', 'g'))) <> upper(trim(regexp_replace(s.address, '\s+', ' ', 'g'))), true) AS am,
    coalesce(upper(trim(regexp_replace(l.city, '\s+', ' ', 'g'))) <> upper(trim(regexp_replace(s.city, '\s+', ' ', 'g'))), true) AS cm
  FROM invoice_lines l JOIN stores s ON l.store_number = s.store_number)
SELECT store_number, count(*) AS lines, count(*) FILTER (WHERE nm) AS name_mismatch,
       count(*) FILTER (WHERE am) AS address_mismatch, count(*) FILTER (WHERE cm) AS city_mismatch
FROM j GROUP BY 1 HAVING count(*) FILTER (WHERE nm OR am OR cm) > 0
