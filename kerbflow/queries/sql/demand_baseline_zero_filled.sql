WITH service_dates AS (
  SELECT DISTINCT pickup_date, pickup_month, pickup_day_of_week FROM silver_trips
),
filled AS (
  SELECT *, coalesce(trip_count, 0) AS trips
  FROM slot_totals
  JOIN service_dates USING (pickup_month, pickup_day_of_week)
  LEFT JOIN gold_zone_hour_demand
    USING (pickup_date, pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id)
)
SELECT
  pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id,
  count(*) AS service_days,
  count(trip_count) AS observed_days,
  avg(trips) AS avg_trip_count,
  list_sort(list(trips))[(count(*) + 1) // 2] AS median_trip_count,
  list_sort(list(trips))[(9 * count(*) + 9) // 10] AS p90_trip_count
FROM filled
GROUP BY ALL
