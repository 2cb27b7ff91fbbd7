SELECT
  time_of_day,
  day_type,
  round(favg(avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_count
FROM gold_demand_baseline
GROUP BY ALL
