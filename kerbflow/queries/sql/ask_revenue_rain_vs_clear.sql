SELECT
  weather_condition,
  count(DISTINCT pickup_date) AS day_count,
  count(*) AS trip_count,
  round(favg(total_amount)::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_amount,
  round((fsum(total_amount) / day_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_daily_revenue
FROM silver_trips
JOIN (SELECT DISTINCT weather_date, weather_condition FROM silver_weather)
  ON weather_date = pickup_date
WHERE weather_condition IN ('Rain', 'Clear/Other')
GROUP BY weather_condition
