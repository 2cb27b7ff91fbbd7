SELECT
  pickup_date, pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id,
  pickup_borough, pickup_zone, pickup_service_zone, pickup_is_airport, pickup_is_core,
  count(*) AS trip_count,
  count(DISTINCT trip_id) AS distinct_trip_count,
  avg(fare_amount) AS avg_fare_amount,
  avg(total_amount) AS avg_total_amount,
  avg(trip_distance_miles) AS avg_trip_distance_miles,
  avg(trip_duration_minutes) AS avg_trip_duration_minutes,
  avg(avg_speed_mph) AS avg_speed_mph,
  sum(total_amount) AS total_revenue_amount
FROM silver_trips
GROUP BY ALL
