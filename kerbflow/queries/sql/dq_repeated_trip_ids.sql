SELECT
  trip_id,
  any_value(pickup_ts) AS pickup_ts,
  any_value(pickup_location_id) AS pickup_location_id,
  count(*) AS row_count,
  count(DISTINCT (source_year, source_month)) AS source_month_count,
  sum(total_amount) - any_value(total_amount) AS excess_revenue
FROM silver_trips
GROUP BY trip_id
HAVING row_count > 1
