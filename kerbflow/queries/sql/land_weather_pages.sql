WITH chosen AS (
  SELECT *
  FROM weather_page_results
  WHERE len(results) > 0
  WINDOW same_request AS (PARTITION BY station, request_year)
  QUALIFY fetched_at = if(
    request_year = 2025, max(fetched_at) OVER same_request, min(fetched_at) OVER same_request
  )
)
SELECT
  page_id,
  result_no::INT AS result_no,
  request_year,
  result ->> 'date' AS obs_date,
  result ->> 'station' AS station,
  result ->> 'datatype' AS datatype,
  try_cast(result ->> 'value' AS DOUBLE) AS obs_value
FROM (SELECT *, unnest(results) AS result, generate_subscripts(results, 1) AS result_no FROM chosen)
