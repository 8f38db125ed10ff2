-- Store numbers on lines that the registry does not know, with their line counts.
SELECT store_number, count(*) AS lines FROM invoice_lines WHERE store_number IS NOT NULL
  AND store_number NOT IN (SELECT store_number FROM stores WHERE store_number IS NOT NULL) GROUP BY 1
