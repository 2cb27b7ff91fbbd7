SELECT
  time_bucket(INTERVAL 15 MINUTES, event_ts) AS window_start_ts,
  window_start_ts + INTERVAL 15 MINUTES AS window_end_ts,
  pickup_location_id,
  count(*) AS request_count,
  sum(estimated_fare_amount) AS estimated_fare_total
FROM request_deliveries
WHERE event_ts IS NOT NULL
GROUP BY window_start_ts, pickup_location_id
