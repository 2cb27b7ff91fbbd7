SELECT
  pickup_location_id, pickup_borough, pickup_zone,
  live_request_count, baseline_avg_trip_count, demand_ratio,
  (
    SELECT 1 + count(*) FROM view_live_zone_summary other WHERE other.demand_ratio > z.demand_ratio
  )::INT AS ratio_rank
FROM view_live_zone_summary z
WHERE demand_ratio IS NOT NULL
