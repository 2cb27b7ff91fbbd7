WITH surges AS (
  SELECT
    window_start_ts, window_end_ts, pickup_location_id, pickup_borough, pickup_zone,
    live_request_count, baseline_avg_trip_count, demand_ratio, anomaly_band,
    count(related_event_id) > 0 AS near_game
  FROM explained_surges
  GROUP BY ALL
),
runs AS (
  -- Within an unbroken run, the number of a window and its number among the surges rise together.
  SELECT
    *,
    epoch(window_start_ts) / 900
      - row_number() OVER (PARTITION BY pickup_location_id ORDER BY window_start_ts) AS run
  FROM surges
)
SELECT
  min(window_start_ts) AS episode_start_ts,
  max(window_end_ts) AS episode_end_ts,
  pickup_location_id,
  pickup_borough,
  pickup_zone,
  count(*) AS window_count,
  sum(live_request_count)::BIGINT AS request_count,
  round(fsum(live_request_count - baseline_avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE
    AS extra_requests,
  max(demand_ratio) AS peak_demand_ratio,
  arg_max(anomaly_band, demand_ratio) AS peak_band,
  count(*) FILTER (near_game) AS windows_near_event
FROM runs
GROUP BY pickup_location_id, pickup_borough, pickup_zone, run
