SELECT
  pickup_borough,
  pickup_zone,
  round(favg(avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_hourly_demand,
  max(p90_trip_count) AS p90_hourly_demand,
  round(favg(avg_total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount,
  round(favg(avg_trip_duration_minutes)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration_minutes
FROM gold_demand_baseline
GROUP BY ALL
