SELECT
  pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id,
  pickup_borough, pickup_zone, pickup_service_zone, pickup_is_airport, pickup_is_core,
  count(*) AS observed_days,
  avg(trip_count) AS avg_trip_count,
  list_sort(list(trip_count))[(count(*) + 1) // 2] AS median_trip_count,
  list_sort(list(trip_count))[(9 * count(*) + 9) // 10] AS p90_trip_count,
  min(trip_count) AS min_trip_count,
  max(trip_count) AS max_trip_count,
  avg(avg_fare_amount) AS avg_fare_amount,
  avg(avg_total_amount) AS avg_total_amount,
  avg(avg_trip_distance_miles) AS avg_trip_distance_miles,
  avg(avg_trip_duration_minutes) AS avg_trip_duration_minutes,
  avg(avg_speed_mph) AS avg_speed_mph,
  avg(total_revenue_amount) AS avg_total_revenue_amount,
  if(pickup_day_of_week IN (1, 7), 'Weekend', 'Weekday') AS day_type,
  CASE
    WHEN pickup_hour < 5 OR pickup_hour > 20 THEN 'Late Night'
    WHEN pickup_hour <= 10 THEN 'Morning'
    WHEN pickup_hour <= 15 THEN 'Midday'
    ELSE 'Evening'
  END AS time_of_day
FROM gold_zone_hour_demand
GROUP BY ALL
