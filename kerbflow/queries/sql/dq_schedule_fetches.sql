WITH ranked AS (
  SELECT
    fetch_id,
    row_number() OVER (PARTITION BY event_id ORDER BY fetch_id DESC, game_no DESC) AS n
  FROM listed_home_games
)
SELECT
  feed, league, team_ref, team_name, season,
  count(DISTINCT fetch_id) AS fetch_count,
  count(DISTINCT fetch_id) FILTER (failed) AS failed_fetch_count,
  arg_max(failed, fetch_id) AS last_fetch_failed,
  count(n) AS home_game_count,
  count(*) FILTER (n = 1) AS published_game_count,
  (sum(home_game_count) OVER team)::BIGINT AS team_home_game_count,
  (sum(published_game_count) OVER team)::BIGINT AS team_published_game_count
FROM schedule_responses LEFT JOIN ranked USING (fetch_id)
GROUP BY feed, league, team_ref, team_name, season
WINDOW team AS (PARTITION BY feed, league, team_ref, team_name)
