WITH versions AS (
  SELECT
    *,
    lag(fetch_id) OVER (PARTITION BY feed, league, team_ref, season ORDER BY fetch_id)
      AS previous_fetch_id
  FROM schedule_responses
  WHERE NOT failed
  QUALIFY previous_fetch_id IS NOT NULL
),
games AS (
  SELECT fetch_id, event_id, event_start_ts_utc, event_start_ts_local, venue_name
  FROM listed_home_games
  QUALIFY game_no = max(game_no) OVER (PARTITION BY fetch_id, event_id)
),
earlier AS (
  SELECT v.fetch_id, g.* EXCLUDE (fetch_id)
  FROM versions v JOIN games g ON g.fetch_id = v.previous_fetch_id
)
SELECT
  fetch_id, previous_fetch_id, event_id, league, team_name, season,
  CASE
    WHEN a.event_start_ts_utc IS NULL THEN 'added'
    WHEN b.event_start_ts_utc IS NULL THEN 'dropped'
    WHEN a.event_start_ts_utc != b.event_start_ts_utc THEN 'rescheduled'
    WHEN a.venue_name != b.venue_name THEN 'relocated'
  END AS change_type,
  a.event_start_ts_local AS old_start_ts_local,
  b.event_start_ts_local AS new_start_ts_local,
  a.venue_name AS old_venue_name,
  b.venue_name AS new_venue_name
FROM earlier a FULL JOIN games b USING (fetch_id, event_id) JOIN versions USING (fetch_id)
WHERE change_type IS NOT NULL
