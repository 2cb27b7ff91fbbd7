SELECT
  weather_condition, pickup_borough, pickup_zone,
  count(*) AS observed_zone_hours,
  round(favg(demand_lift_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_demand_lift_pct,
  round(avg(trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_observed_trip_count,
  round(favg(baseline_avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_baseline_trip_count
FROM gold_weather_impact
WHERE baseline_avg_trip_count >= 20
GROUP BY ALL
