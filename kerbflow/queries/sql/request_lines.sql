SELECT
  file_name,
  line_no::INT AS line_no,
  CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS object
FROM (
  SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
  FROM (SELECT file_name, string_split(body, chr(10)) AS lines FROM request_files)
)
WHERE regexp_matches(line, '\S')
