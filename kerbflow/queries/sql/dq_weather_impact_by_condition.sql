SELECT
  weather_condition,
  count(*) AS zone_hour_rows,
  round(avg(trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_observed_trip_count,
  round(favg(baseline_avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_baseline_trip_count,
  round(favg(demand_lift_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_demand_lift_pct,
  round(favg(avg_trip_duration_minutes)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration_minutes,
  round(favg(avg_speed_mph)::DECIMAL(38, 9), 2)::DOUBLE AS avg_speed_mph
FROM gold_weather_impact
GROUP BY ALL
