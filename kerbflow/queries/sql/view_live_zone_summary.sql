SELECT
  pickup_location_id, pickup_borough, pickup_zone,
  requests AS live_request_count,
  expected AS baseline_avg_trip_count,
  round(ratio, 2)::DOUBLE AS demand_ratio,
  round(100 * ratio - 100, 2)::DOUBLE AS demand_lift_pct,
  peak AS max_window_demand_ratio,
  if(ratio >= 2, 'High', if(ratio >= 1.3, 'Medium', 'Normal')) AS anomaly_band
FROM (
  SELECT
    pickup_location_id, pickup_borough, pickup_zone,
    sum(live_request_count)::BIGINT AS requests,
    fsum(baseline_avg_trip_count) AS expected,
    (requests / expected)::DECIMAL(30, 11) AS ratio,
    max(demand_ratio) AS peak
  FROM live_demand_vs_baseline
  GROUP BY 1, 2, 3
)
