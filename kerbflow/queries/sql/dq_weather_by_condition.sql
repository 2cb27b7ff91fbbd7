SELECT
  weather_condition,
  count(*) AS day_count,
  round(favg(precipitation_inches)::DECIMAL(38, 9), 3)::DOUBLE AS avg_precipitation_inches,
  round(favg(snowfall_inches)::DECIMAL(38, 9), 3)::DOUBLE AS avg_snowfall_inches,
  round(favg(temp_avg_f)::DECIMAL(38, 9), 1)::DOUBLE AS avg_temp_f
FROM silver_weather
GROUP BY ALL
