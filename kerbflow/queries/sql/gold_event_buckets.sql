SELECT
  event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough,
  event_start_ts_local, estimated_event_end_ts_local,
  analysis_window_start_ts + to_hours(step) AS bucket_start_ts,
  bucket_start_ts + to_hours(1) AS bucket_end_ts,
  step - 4 AS relative_hour_from_start,
  CASE
    WHEN step < 4 THEN 'Pre-event'
    WHEN bucket_start_ts < estimated_event_end_ts_local THEN 'During-event'
    ELSE 'Post-event'
  END AS event_phase,
  bucket_start_ts::DATE AS bucket_date,
  month(bucket_start_ts)::INT AS bucket_month,
  (dayofweek(bucket_start_ts) + 1)::INT AS bucket_day_of_week,
  hour(bucket_start_ts)::INT AS bucket_hour
FROM (
  SELECT
    *,
    unnest(range(date_sub('hour', analysis_window_start_ts, analysis_window_end_ts))) AS step
  FROM silver_sports_events
)
