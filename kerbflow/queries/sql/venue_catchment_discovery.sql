WITH hours AS (
  SELECT DISTINCT
    venue_name, bucket_date AS pickup_date, bucket_month AS pickup_month,
    bucket_day_of_week AS pickup_day_of_week, bucket_hour AS pickup_hour
  FROM gold_event_buckets
  WHERE event_phase = 'Post-event' AND bucket_date IN (SELECT pickup_date FROM silver_trips)
),
seen AS (
  SELECT venue_name, pickup_location_id AS location_id, count(*) AS trip_count
  FROM hours JOIN silver_trips USING (pickup_date, pickup_hour)
  GROUP BY ALL
),
expected AS (
  SELECT venue_name, pickup_location_id AS location_id, sum(avg_trip_count) AS expected_trip_count
  FROM hours JOIN demand_baseline_zero_filled USING (pickup_month, pickup_day_of_week, pickup_hour)
  GROUP BY ALL
)
SELECT
  venue_name, location_id, borough, zone_name, catchment_type,
  (SELECT count(*) FROM hours h WHERE h.venue_name = seen.venue_name) AS post_game_hours,
  trip_count,
  expected_trip_count,
  trip_count / expected_trip_count AS demand_ratio,
  CASE
    WHEN round(demand_ratio, 11) >= 2 THEN 'Very High Increase'
    WHEN round(demand_ratio, 11) >= 1.5 THEN 'High Increase'
    WHEN round(demand_ratio, 11) >= 1.2 THEN 'Moderate Increase'
    WHEN round(demand_ratio, 11) <= 0.7 THEN 'Decrease'
    ELSE 'Normal'
  END AS demand_lift_band
FROM seen
JOIN expected USING (venue_name, location_id)
LEFT JOIN venue_catchment USING (venue_name, location_id)
LEFT JOIN silver_zones USING (location_id)
