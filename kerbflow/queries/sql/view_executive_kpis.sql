SELECT
  'Historical sample' AS metric_scope,
  count(*) AS total_trips,
  count(DISTINCT pickup_date) AS active_days,
  round(fsum(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_revenue,
  round(favg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_amount,
  round(favg(trip_duration_minutes)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration_minutes,
  round(favg(trip_distance_miles)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_distance_miles
FROM silver_trips
