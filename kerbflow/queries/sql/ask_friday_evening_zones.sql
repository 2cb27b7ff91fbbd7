SELECT
  (row_number() OVER (ORDER BY avg_hourly_demand DESC, pickup_location_id))::INT AS demand_rank,
  *
FROM (
  SELECT
    pickup_location_id, pickup_borough, pickup_zone,
    round(favg(avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_hourly_demand
  FROM gold_demand_baseline
  WHERE pickup_day_of_week = 6 AND pickup_hour BETWEEN 16 AND 20
  GROUP BY ALL
)
QUALIFY demand_rank <= 5
