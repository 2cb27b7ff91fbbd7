WITH pages AS (
  SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM weather_pages
)
SELECT
  * EXCLUDE (body),
  CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]') END
    AS results,
  CASE WHEN results IS NOT NULL THEN try_cast(body ->> '$.metadata.resultset.count' AS BIGINT) END
    AS announced
FROM pages
