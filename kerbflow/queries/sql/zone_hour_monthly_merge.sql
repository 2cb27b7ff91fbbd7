SELECT
  pickup_date, pickup_hour, pickup_location_id,
  count(*) AS trip_count,
  sum(total_amount) AS total_revenue_amount,
  avg(trip_duration_minutes) AS avg_trip_duration_minutes,
  count(DISTINCT (source_year, source_month)) AS delivery_count
FROM silver_trips
GROUP BY ALL
