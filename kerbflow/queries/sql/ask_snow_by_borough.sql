WITH by_weather AS (
  SELECT
    pickup_borough,
    weather_condition = 'Snow' AS snowed,
    count(*) AS zone_hours,
    round(avg(trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS trips,
    round(favg(baseline_avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS baseline,
    round(favg(demand_lift_pct)::DECIMAL(38, 9), 2)::DOUBLE AS lift
  FROM gold_weather_impact
  GROUP BY ALL
)
SELECT
  asked.pickup_borough,
  coalesce(snow.zone_hours, 0) AS snow_zone_hours,
  snow.trips AS snow_avg_trip_count,
  snow.baseline AS snow_avg_baseline_trip_count,
  snow.lift AS snow_avg_lift_pct,
  other.lift AS other_avg_lift_pct
FROM (VALUES ('Aldermoor'), ('Brackwell')) AS asked (pickup_borough)
LEFT JOIN by_weather snow ON snow.pickup_borough = asked.pickup_borough AND snow.snowed
LEFT JOIN by_weather other ON other.pickup_borough = asked.pickup_borough AND NOT other.snowed
