-- Trips, revenue, distance and duration per day and pickup borough.
SELECT
  pickup_date,
  date_format(pickup_date, 'yyyy-MM') AS year_month,
  year(pickup_date) AS pickup_year,
  month(pickup_date) AS pickup_month,
  pickup_borough,
  trip_count,
  {rounded}(days.total_revenue_amount) AS total_revenue,
  {rounded}(days.total_distance_miles) AS total_distance_miles,
  {rounded}(days.total_duration_minutes) AS total_duration_minutes,
  {rounded}(days.total_revenue_amount / trip_count) AS avg_trip_amount,
  {rounded}(days.total_distance_miles / trip_count) AS avg_trip_distance_miles,
  {rounded}(days.total_duration_minutes / trip_count) AS avg_trip_duration_minutes
FROM {gold_borough_day_rollup} AS days
