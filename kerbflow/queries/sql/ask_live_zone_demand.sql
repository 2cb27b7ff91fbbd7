SELECT
  location_id AS pickup_location_id,
  borough AS pickup_borough,
  zone_name AS pickup_zone,
  coalesce(live_request_count, 0) AS live_request_count,
  baseline_avg_trip_count, demand_ratio, anomaly_band
FROM silver_zones
LEFT JOIN live_demand_vs_baseline d
  ON d.pickup_location_id = location_id AND window_start_ts = TIMESTAMP '2025-01-18 17:45:00'
WHERE zone_name ILIKE '%highmarket%'
