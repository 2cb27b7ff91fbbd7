SELECT
  pickup_location_id, pickup_borough, pickup_zone, pickup_month, pickup_day_of_week, pickup_hour,
  observed_days,
  round(b.avg_trip_count::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_count,
  median_trip_count,
  p90_trip_count,
  round(avg_total_amount::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount
FROM gold_demand_baseline b
WHERE pickup_borough = 'Aldermoor'
ORDER BY b.avg_trip_count DESC, pickup_location_id, pickup_month, pickup_day_of_week, pickup_hour
LIMIT 20
