-- Each pickup zone's requests against its baseline, over the whole live horizon.
WITH zones AS (
  SELECT
    pickup_location_id,
    pickup_borough,
    pickup_zone,
    sum(live_request_count) AS requests,
    sum(baseline_avg_trip_count) AS expected,
    try_divide(sum(live_request_count), sum(baseline_avg_trip_count)) AS ratio,
    max(demand_ratio) AS peak_ratio
  FROM {live_demand_vs_baseline}
  GROUP BY ALL
)
SELECT
  pickup_location_id,
  pickup_borough,
  pickup_zone,
  requests AS live_request_count,
  expected AS baseline_avg_trip_count,
  {rounded}(ratio) AS demand_ratio,
  {rounded}(100 * (ratio - 1)) AS demand_lift_pct,
  peak_ratio AS max_window_demand_ratio,
  CASE
    WHEN {at_least}(ratio, 2) THEN 'High'
    WHEN {at_least}(ratio, 1.3) THEN 'Medium'
    ELSE 'Normal'
  END AS anomaly_band
FROM zones
