-- Per source system: batches with lines, lines, strict-bad lines and their share.
WITH rep AS (SELECT invoice_and_item_number AS k FROM invoice_lines
             WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
t AS (SELECT l.batch_id, (l.store_location IS NULL OR rep.k IS NOT NULL OR l.invoice_and_item_number IS NULL
             OR coalesce(l.date IS NOT NULL AND NOT regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
             OR coalesce(l.sale_dollars < 0, false) OR coalesce(l.bottles_sold < 1, false)) AS bad
      FROM invoice_lines l LEFT JOIN rep ON l.invoice_and_item_number = rep.k)
SELECT b.source_system, count(DISTINCT t.batch_id) AS batches, count(*) AS lines,
       count(*) FILTER (WHERE bad) AS bad_lines, count(*) FILTER (WHERE bad) / count(*) AS bad_share
FROM t LEFT JOIN (SELECT DISTINCT batch_id, source_system FROM load_batches) b ON t.batch_id = b.batch_id
GROUP BY 1
