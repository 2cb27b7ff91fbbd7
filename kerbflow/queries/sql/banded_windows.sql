SELECT
  window_start_ts,
  window_end_ts,
  w.pickup_location_id,
  borough AS pickup_borough,
  zone_name AS pickup_zone,
  request_count AS live_request_count,
  slot_mean / 4 AS baseline_avg_trip_count,
  round((4 * request_count * slot_days / slot_trips)::DECIMAL(38, 9), 2)::DOUBLE AS demand_ratio,
  round((400 * request_count * slot_days / slot_trips - 100)::DECIMAL(38, 9), 1)::DOUBLE
    AS demand_lift_pct,
  CASE
    WHEN demand_ratio IS NULL THEN 'No Baseline'
    WHEN demand_ratio <= 0.5 THEN 'Low'
    WHEN demand_ratio < 1.2 THEN 'Normal'
    WHEN demand_ratio < 1.5 THEN 'Elevated'
    WHEN demand_ratio < 2 THEN 'High'
    ELSE 'Critical'
  END AS anomaly_band
FROM stream_window_counts w
LEFT JOIN silver_zones ON location_id = w.pickup_location_id
LEFT JOIN slot_totals s
  ON s.pickup_location_id = w.pickup_location_id AND pickup_month = month(window_start_ts)
  AND pickup_day_of_week = dayofweek(window_start_ts) + 1 AND pickup_hour = hour(window_start_ts)
