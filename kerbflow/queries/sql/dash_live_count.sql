SELECT
  count(*) AS live_request_count,
  round(fsum(estimated_fare_amount)::DECIMAL(38, 9), 2)::DOUBLE AS estimated_fare_total,
  count(DISTINCT pickup_location_id) AS active_zone_count,
  time_bucket(INTERVAL 15 MINUTES, max(event_ts)) AS latest_window_start_ts
FROM request_deliveries
WHERE event_ts >= TIMESTAMP '2025-01-17 18:00:00'
