-- Demand, lift and speed per calendar month, pickup borough and weather condition.
SELECT
  year_month,
  pickup_borough,
  weather_condition,
  count(*) AS zone_hour_rows,
  {rounded}(avg(trip_count)) AS avg_observed_trip_count,
  {rounded}(avg(baseline_avg_trip_count)) AS avg_baseline_trip_count,
  {rounded}(avg(demand_lift_pct)) AS avg_demand_lift_pct,
  {rounded}(avg(avg_trip_duration_minutes)) AS avg_trip_duration_minutes,
  {rounded}(avg(avg_speed_mph)) AS avg_speed_mph
FROM (SELECT *, date_format(pickup_date, 'yyyy-MM') AS year_month FROM {gold_weather_impact})
GROUP BY year_month, pickup_borough, weather_condition
