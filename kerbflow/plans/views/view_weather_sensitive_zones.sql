-- The lift per weather condition and zone name, in hours busy enough for a lift to mean something.
SELECT
  weather_condition,
  pickup_borough,
  pickup_zone,
  count(*) AS observed_zone_hours,
  {rounded}(avg(demand_lift_pct)) AS avg_demand_lift_pct,
  {rounded}(avg(trip_count)) AS avg_observed_trip_count,
  {rounded}(avg(baseline_avg_trip_count)) AS avg_baseline_trip_count
FROM {gold_weather_impact}
WHERE baseline_avg_trip_count >= 20
GROUP BY weather_condition, pickup_borough, pickup_zone
