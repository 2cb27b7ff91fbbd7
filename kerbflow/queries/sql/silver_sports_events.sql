WITH readable AS (
  SELECT * REPLACE (
    regexp_extract(event_start_ts_utc, shape) AS event_start_ts_utc,
    regexp_extract(event_start_ts_local, shape) AS event_start_ts_local,
    regexp_extract(event_date_local, '^\d{4}-\d\d-\d\d$') AS event_date_local,
    regexp_extract(estimated_event_end_ts_local, shape) AS estimated_event_end_ts_local
  )
  FROM (
    SELECT *, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)$' AS shape
    FROM sports_events
  )
  WHERE is_home_event AND include_in_taxi_analysis
),
timed AS (
  SELECT * EXCLUDE (shape) REPLACE (
    timezone('UTC', try_cast(event_start_ts_utc AS TIMESTAMPTZ)) AS event_start_ts_utc,
    timezone('America/New_York', try_cast(event_start_ts_local AS TIMESTAMPTZ))
      AS event_start_ts_local,
    try_cast(event_date_local AS DATE) AS event_date_local,
    timezone('America/New_York', try_cast(estimated_event_end_ts_local AS TIMESTAMPTZ))
      AS estimated_event_end_ts_local
  )
  FROM readable
)
SELECT
  *,
  event_start_ts_local::DATE AS event_start_date_local,
  hour(event_start_ts_local)::INT AS event_start_hour_local,
  hour(estimated_event_end_ts_local)::INT AS estimated_event_end_hour_local,
  event_start_ts_local - to_hours(4) AS analysis_window_start_ts,
  estimated_event_end_ts_local + to_hours(4) AS analysis_window_end_ts
FROM timed
WHERE event_start_ts_local IS NOT NULL AND estimated_event_end_ts_local IS NOT NULL
