SELECT
  pickup_date,
  strftime(pickup_date, '%Y-%m') AS year_month,
  year(pickup_date)::INT AS pickup_year,
  pickup_month,
  pickup_borough,
  count(*) AS trip_count,
  round(fsum(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS total_revenue,
  round(fsum(trip_distance_miles)::DECIMAL(38, 9), 2)::DOUBLE AS total_distance_miles,
  round(fsum(trip_duration_minutes)::DECIMAL(38, 9), 2)::DOUBLE AS total_duration_minutes,
  round(favg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_amount,
  round(favg(trip_distance_miles)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_distance_miles,
  round(favg(trip_duration_minutes)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration_minutes
FROM silver_trips
GROUP BY ALL
