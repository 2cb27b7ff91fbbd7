-- The headline figures of all clean trips, in one row.
SELECT
  'Historical sample' AS metric_scope,
  coalesce(sum(trip_count), 0) AS total_trips,
  count(DISTINCT pickup_date) AS active_days,
  {rounded}(sum(total_revenue_amount)) AS total_revenue,
  {rounded}(sum(total_revenue_amount) / sum(trip_count)) AS avg_trip_amount,
  {rounded}(sum(total_duration_minutes) / sum(trip_count)) AS avg_trip_duration_minutes,
  {rounded}(sum(total_distance_miles) / sum(trip_count)) AS avg_trip_distance_miles
FROM {gold_borough_day_rollup}
