SELECT
  league, team_name, venue_name,
  count(*) AS event_count,
  min(event_start_ts_local) AS first_event,
  max(event_start_ts_local) AS last_event
FROM silver_sports_events
GROUP BY ALL
