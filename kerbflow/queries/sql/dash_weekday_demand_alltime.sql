SELECT
  pickup_borough,
  pickup_day_of_week,
  dayname(pickup_date) AS day_of_week_name,
  isodow(pickup_date)::INT AS day_of_week_sort,
  count(*) AS total_trip_count,
  count(DISTINCT pickup_date) AS observed_days,
  round((total_trip_count / observed_days)::DECIMAL(38, 9), 2)::DOUBLE AS avg_daily_trip_count,
  round((fsum(total_amount) / observed_days)::DECIMAL(38, 9), 2)::DOUBLE AS avg_daily_revenue,
  round(favg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_amount
FROM silver_trips
GROUP BY 1, 2, 3, 4
