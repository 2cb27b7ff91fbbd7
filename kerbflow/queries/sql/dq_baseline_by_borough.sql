SELECT
  pickup_borough,
  count(*) AS baseline_rows,
  round(favg(avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_hourly_trip_count,
  max(p90_trip_count) AS max_p90_trip_count
FROM gold_demand_baseline
GROUP BY ALL
