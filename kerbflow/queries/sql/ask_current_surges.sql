WITH run_starts AS (
  SELECT pickup_location_id, max(window_start_ts) AS surge_since_ts
  FROM live_surge_alerts surge
  WHERE window_start_ts <= TIMESTAMP '2025-01-18 17:45:00' AND NOT EXISTS (
    SELECT 1
    FROM live_surge_alerts earlier
    WHERE earlier.pickup_location_id = surge.pickup_location_id
      AND earlier.window_end_ts = surge.window_start_ts
  )
  GROUP BY ALL
)
SELECT
  pickup_location_id, pickup_borough, pickup_zone,
  live_request_count, baseline_avg_trip_count, demand_ratio, anomaly_band, surge_since_ts,
  count(DISTINCT related_event_id) AS related_event_count
FROM live_surge_alerts JOIN run_starts USING (pickup_location_id)
WHERE window_start_ts = TIMESTAMP '2025-01-18 17:45:00'
GROUP BY ALL
