WITH refunds AS (
  SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    trip_distance, -total_amount AS refunded, count(*) AS refund_rows
  FROM quarantine_trips
  WHERE reasons = 'total_invalid' AND total_amount < 0
  GROUP BY ALL
),
matched AS (
  SELECT r.*, count(trip_id) AS charged_rows
  FROM refunds r
  LEFT JOIN silver_trips
    ON vendor_id IS NOT DISTINCT FROM vendorid
    AND pickup_ts = tpep_pickup_datetime AND dropoff_ts = tpep_dropoff_datetime
    AND pickup_location_id = pulocationid AND dropoff_location_id = dolocationid
    AND trip_distance_miles = trip_distance AND total_amount = refunded
  GROUP BY ALL
)
SELECT
  strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
  sum(refund_rows)::BIGINT AS refund_rows,
  sum(cancelled)::BIGINT AS cancelled_trips,
  round(sum(cancelled * refunded::DECIMAL(18, 9)), 2)::DOUBLE AS overstated_revenue
FROM (SELECT *, least(refund_rows, charged_rows) AS cancelled FROM matched)
GROUP BY year_month
