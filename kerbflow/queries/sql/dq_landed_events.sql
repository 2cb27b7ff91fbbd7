SELECT
  year(try_strptime(event_date_local, '%Y-%m-%d'))::INT AS event_year,
  league, team_name, venue_name,
  count(*) AS event_count,
  (sum(count(*)) OVER (PARTITION BY event_year, league))::BIGINT AS league_year_count
FROM sports_events
GROUP BY 1, 2, 3, 4
