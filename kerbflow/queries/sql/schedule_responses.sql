SELECT
  * EXCLUDE (body),
  CASE
    WHEN NOT json_valid(body) THEN NULL
    WHEN feed = 'arena' THEN json_type(body, '$.events')
    WHEN feed = 'ballpark' THEN json_type(body, '$.dates')
  END IS DISTINCT FROM 'ARRAY' AS failed
FROM schedule_payloads
