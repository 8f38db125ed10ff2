-- Item numbers on lines that the registry does not know, with their line counts.
SELECT item_number, count(*) AS lines FROM invoice_lines WHERE item_number IS NOT NULL
  AND item_number NOT IN (SELECT item_number FROM products WHERE item_number IS NOT NULL) GROUP BY 1
