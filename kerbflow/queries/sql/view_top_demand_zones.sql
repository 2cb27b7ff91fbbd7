SELECT
  strftime(pickup_date, '%Y-%m') AS year_month,
  pickup_borough, pickup_zone, pickup_location_id,
  round(avg(trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_hourly_demand,
  list_sort(list(trip_count))[(9 * count(*) + 9) // 10] AS p90_hourly_demand,
  round(avg(round(avg_total_amount::DECIMAL(38, 9), 2))::DECIMAL(38, 9), 2)::DOUBLE
    AS avg_trip_amount
FROM gold_zone_hour_demand
GROUP BY ALL
