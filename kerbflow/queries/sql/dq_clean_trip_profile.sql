SELECT
  count(*) AS total_rows,
  min(pickup_ts) AS min_pickup_ts,
  max(pickup_ts) AS max_pickup_ts,
  min(dropoff_ts) AS min_dropoff_ts,
  max(dropoff_ts) AS max_dropoff_ts,
  count(*) - count(pickup_borough) AS missing_pickup_zone_rows,
  count(*) - count(dropoff_borough) AS missing_dropoff_zone_rows
FROM silver_trips
