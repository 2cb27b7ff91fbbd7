WITH fields AS (
  SELECT file_name, field_name, json_type(object -> field_name) AS kind
  FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM request_lines)
)
SELECT
  field_name,
  CASE
    WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
    WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
    WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
    WHEN bool_and(kind = 'OBJECT') THEN 'struct'
    WHEN bool_and(kind = 'ARRAY') THEN 'array'
    ELSE 'string'
  END AS inferred_type,
  count(*) AS value_count,
  min(file_name) AS first_file
FROM fields
WHERE kind <> 'NULL'
GROUP BY field_name
