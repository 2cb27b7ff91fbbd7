-- The mean and the 90th-percentile hour of each pickup zone per calendar month.
WITH hours AS (
  SELECT
    *,
    trunc(pickup_date, 'month') AS first_day,
    {rounded}(avg_total_amount) AS displayed_amount
  FROM {gold_zone_hour_rollup}
),
ranked AS (
  -- A month has at most 744 hours, however busy the zone is.
  SELECT
    *,
    cume_dist() OVER (PARTITION BY first_day, pickup_location_id ORDER BY trip_count)
      AS share_no_busier
  FROM hours
)
SELECT
  date_format(first_day, 'yyyy-MM') AS year_month,
  pickup_borough,
  pickup_zone,
  pickup_location_id,
  {rounded}(avg(trip_count)) AS avg_hourly_demand,
  min(trip_count) FILTER (WHERE share_no_busier >= 0.9) AS p90_hourly_demand,
  {rounded}(avg(displayed_amount)) AS avg_trip_amount
FROM ranked
GROUP BY first_day, pickup_borough, pickup_zone, pickup_location_id
