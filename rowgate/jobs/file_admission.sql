-- Whether each landed file may be loaded, with the first reason it may not.
SELECT file_id, path, octet_length(content) AS size,
  CASE WHEN content IS NULL THEN 'missing' WHEN octet_length(content) = 0 THEN 'empty'
       WHEN NOT coalesce(lower(path) LIKE '%.csv', false) THEN 'unsupported' ELSE 'admitted' END AS status
FROM landing_files
