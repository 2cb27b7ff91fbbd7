WITH newest AS (
  SELECT
    *,
    if(feed = 'ballpark', 180, 150) AS minutes,
    if(venue_name IN (SELECT venue_name FROM venues), venue_name, home_venue) AS listed_venue
  FROM listed_home_games
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetch_id DESC, game_no DESC) = 1
)
SELECT
  event_id, feed AS event_source, league, season, team_name, opponent_name,
  true AS is_home_event,
  team_name || ' vs ' || opponent_name AS event_name,
  'Sports' AS event_type,
  g.venue_name, venue_borough, venue_taxi_zone_hint, venue_latitude, venue_longitude,
  event_start_ts_utc,
  event_start_ts_local,
  event_start_ts_local::DATE AS event_date_local,
  hour(event_start_ts_local)::INT AS event_hour_local,
  event_start_ts_local + to_minutes(minutes) AS estimated_event_end_ts_local,
  minutes / 60 AS event_duration_hours,
  4 AS analysis_before_hours,
  4 AS analysis_after_hours,
  coalesce(include_in_taxi_analysis, true) AS include_in_taxi_analysis
FROM newest g LEFT JOIN venues v ON v.venue_name = g.listed_venue
