SELECT
  time_bucket(INTERVAL 15 MINUTES, event_ts) AS window_start_ts,
  pickup_borough,
  count(*) AS live_request_count,
  (sum(count(*)) OVER (PARTITION BY window_start_ts))::BIGINT AS window_request_count,
  (sum(count(*)) OVER ())::BIGINT AS total_request_count
FROM silver_ride_requests
WHERE event_ts >= TIMESTAMP '2025-01-17 18:00:00'
GROUP BY 1, 2
