WITH elements AS (
  SELECT * EXCLUDE (games), unnest(games) AS game, generate_subscripts(games, 1) AS game_no
  FROM (
    SELECT
      * EXCLUDE (body),
      CASE
        WHEN NOT json_valid(body) THEN NULL
        WHEN feed = 'arena' THEN json_extract(body, '$.events[*]')
        WHEN feed = 'ballpark' THEN json_extract(body, '$.dates[*].games[*]')
      END AS games
    FROM schedule_payloads
  )
),
listed AS (
  SELECT
    *,
    json_extract(game, '$.competitions[0].competitors[*]') AS sides,
    game ->> 'id' AS id,
    coalesce(nullif(game ->> 'date', ''), game ->> '$.competitions[0].date') AS start_text,
    (list_filter(sides, lambda s: (s ->> 'homeAway') = 'home')[-1] ->> '$.team.displayName')
      = team_name AS is_home,
    list_filter(sides, lambda s: (s ->> 'homeAway') = 'away')[-1] ->> '$.team.displayName'
      AS opponent_name,
    game ->> '$.competitions[0].venue.fullName' AS venue
  FROM elements
  WHERE feed = 'arena'
  UNION ALL BY NAME
  SELECT
    *,
    game ->> 'gamePk' AS id,
    game ->> 'gameDate' AS start_text,
    (game ->> '$.teams.home.team.id') = team_ref AS is_home,
    game ->> '$.teams.away.team.name' AS opponent_name,
    game ->> '$.venue.name' AS venue
  FROM elements
  WHERE feed = 'ballpark'
),
timed AS (
  SELECT
    *,
    try_strptime(start_text, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS utc_start,
    timezone('America/New_York', timezone('UTC', utc_start)) AS local_start,
    printf('%s-%02d:00', local_start::VARCHAR, date_diff('hour', local_start, utc_start)) AS stamp
  FROM listed
)
SELECT
  fetch_id,
  game_no::INT AS game_no,
  lower(league) || '_'
    || coalesce(nullif(id, ''), sha256(concat_ws('||', league, team_name, opponent_name, stamp)))
    AS event_id,
  league,
  season,
  team_name,
  opponent_name,
  CASE WHEN coalesce(venue, '') = '' OR contains(lower(venue), lower(home_venue))
    THEN home_venue ELSE venue END AS venue_name,
  utc_start AS event_start_ts_utc,
  local_start AS event_start_ts_local,
  feed,
  home_venue
FROM timed
WHERE is_home AND year(local_start) BETWEEN 2020 AND 2025
