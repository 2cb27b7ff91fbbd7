SELECT
  w.* EXCLUDE (demand_lift_pct),
  event_id AS related_event_id,
  event_name AS related_event_name,
  venue_name AS related_venue_name,
  CASE
    WHEN window_end_ts <= event_start_ts_local THEN 'Pre-event'
    WHEN window_start_ts >= estimated_event_end_ts_local THEN 'Post-event'
    WHEN event_id IS NOT NULL THEN 'During-event'
  END AS event_phase,
  station_id,
  weather_condition,
  CASE
    WHEN event_id IS NULL AND weather_condition IN ('Snow', 'Rain')
      THEN format('{} day demand surge', weather_condition)
    WHEN event_id IS NULL THEN 'Unexplained demand anomaly'
    WHEN weather_condition IN ('Snow', 'Rain')
      THEN format('Surge near {} ({}) + {} weather', venue_name, event_phase, weather_condition)
    ELSE format('Surge near {} — {} ({})', venue_name, event_name, event_phase)
  END AS alert_reason
FROM banded_windows w
LEFT JOIN (SELECT * FROM silver_sports_events JOIN venue_catchment USING (venue_name))
  ON location_id = pickup_location_id
  AND analysis_window_start_ts <= window_start_ts AND window_end_ts <= analysis_window_end_ts
LEFT JOIN silver_weather ON weather_date = window_start_ts::DATE
WHERE demand_ratio >= 1.2
