WITH surges AS (
  SELECT
    window_start_ts, pickup_location_id, anomaly_band, live_request_count,
    count(related_event_id) > 0 AS near_game,
    count(*) FILTER (weather_condition IN ('Snow', 'Rain')) > 0 AS wet
  FROM explained_surges
  GROUP BY ALL
)
SELECT
  window_start_ts::DATE AS alert_date,
  anomaly_band,
  count(*) AS surge_count,
  sum(live_request_count)::BIGINT AS request_count,
  count(*) FILTER (near_game) AS near_event_count,
  count(*) FILTER (wet) AS wet_count,
  count(*) FILTER (NOT near_game AND NOT wet) AS unexplained_count
FROM surges
GROUP BY ALL
