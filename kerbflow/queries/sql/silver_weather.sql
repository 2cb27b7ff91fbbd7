SELECT
  try_cast(regexp_extract(obs_date, '^\d{4}-\d\d-\d\d') AS DATE) AS weather_date,
  station AS station_id,
  coalesce(max(obs_value) FILTER (datatype = 'PRCP'), 0) AS precipitation_mm,
  precipitation_mm / 25.4 AS precipitation_inches,
  coalesce(max(obs_value) FILTER (datatype = 'SNOW'), 0) AS snowfall_mm,
  snowfall_mm / 25.4 AS snowfall_inches,
  max(obs_value) FILTER (datatype = 'TMAX') AS temp_max_c,
  max(obs_value) FILTER (datatype = 'TMIN') AS temp_min_c,
  (temp_max_c + temp_min_c) / 2 AS temp_avg_c,
  temp_max_c * 1.8 + 32 AS temp_max_f,
  temp_min_c * 1.8 + 32 AS temp_min_f,
  temp_avg_c * 1.8 + 32 AS temp_avg_f,
  precipitation_mm > 0 AS has_precipitation,
  snowfall_mm > 0 AS has_snow,
  CASE
    WHEN has_snow THEN 'Snow'
    WHEN has_precipitation THEN 'Rain'
    WHEN temp_avg_f < 32 THEN 'Cold'
    WHEN temp_avg_f >= 85 THEN 'Hot'
    ELSE 'Clear/Other'
  END AS weather_condition
FROM weather_readings
GROUP BY weather_date, station_id
