-- Batches that never committed, with the lines each holds.
SELECT b.batch_id, b.status, b.attempts, b.opened_at,
       (SELECT count(*) FROM invoice_lines l WHERE l.batch_id = b.batch_id) AS line_count
FROM load_batches b WHERE NOT coalesce(lower(trim(b.status)) = 'committed', false)
