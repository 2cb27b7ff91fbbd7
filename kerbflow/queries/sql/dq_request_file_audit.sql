SELECT
  file_name,
  (SELECT count(*) FROM request_lines l WHERE l.file_name = f.file_name) AS record_count,
  strlen(body) AS size_bytes,
  file_name = max(file_name) OVER () AS is_latest,
  count(*) OVER () AS total_files
FROM request_files f
