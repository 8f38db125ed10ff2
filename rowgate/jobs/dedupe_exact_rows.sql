-- Each distinct line once.
SELECT DISTINCT * FROM invoice_lines
