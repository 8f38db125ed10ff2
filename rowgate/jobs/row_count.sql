-- Number of stored invoice lines.
SELECT count(*) AS rows FROM invoice_lines
