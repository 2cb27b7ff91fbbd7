SELECT
  pickup_date, pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id,
  pickup_borough, pickup_zone,
  station_id, weather_condition, precipitation_inches, snowfall_inches, temp_avg_f,
  trip_count,
  slot_mean AS baseline_avg_trip_count,
  slot_p90 AS baseline_p90_trip_count,
  100 * (trip_count * slot_days - slot_trips) / slot_trips AS demand_lift_pct,
  CASE
    WHEN demand_lift_pct >= 50 THEN 'High Increase'
    WHEN demand_lift_pct >= 15 THEN 'Moderate Increase'
    WHEN demand_lift_pct > -30 THEN 'Normal'
    ELSE 'Large Decrease'
  END AS demand_lift_band,
  avg_total_amount, avg_trip_duration_minutes, avg_speed_mph
FROM gold_zone_hour_demand
JOIN slot_totals USING (pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id)
LEFT JOIN silver_weather ON weather_date = pickup_date
