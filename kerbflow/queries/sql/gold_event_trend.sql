SELECT
  b.* EXCLUDE (bucket_date),
  c.location_id AS venue_catchment_location_id,
  c.borough AS venue_catchment_borough,
  c.zone_name AS venue_catchment_zone,
  c.catchment_type,
  coalesce(h.trip_count, 0) AS pickup_trip_count,
  h.avg_total_amount, h.avg_trip_duration_minutes, h.avg_trip_distance_miles,
  slot_mean AS baseline_avg_trip_count,
  slot_p90 AS baseline_p90_trip_count,
  100 * (pickup_trip_count * slot_days - slot_trips) / slot_trips AS demand_lift_pct,
  CASE
    WHEN demand_lift_pct >= 100 THEN 'Very High Increase'
    WHEN demand_lift_pct >= 50 THEN 'High Increase'
    WHEN demand_lift_pct >= 20 THEN 'Moderate Increase'
    WHEN demand_lift_pct <= -30 THEN 'Decrease'
    ELSE 'Normal'
  END AS demand_lift_band,
  avg(pickup_trip_count) OVER game AS event_day_avg_hourly_trip_count,
  max(pickup_trip_count) OVER game AS event_day_max_hourly_trip_count,
  100 * (pickup_trip_count / nullif(event_day_avg_hourly_trip_count, 0) - 1)
    AS event_day_lift_vs_avg_hour_pct
FROM gold_event_buckets b
JOIN silver_venue_catchment c ON c.venue_name = b.venue_name
LEFT JOIN gold_zone_hour_demand h
  ON h.pickup_location_id = c.location_id
  AND h.pickup_date = bucket_date AND h.pickup_hour = bucket_hour
LEFT JOIN slot_totals s
  ON s.pickup_location_id = c.location_id AND s.pickup_month = bucket_month
  AND s.pickup_day_of_week = bucket_day_of_week AND s.pickup_hour = bucket_hour
WINDOW game AS (PARTITION BY event_id, c.location_id)
