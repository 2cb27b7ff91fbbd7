SELECT
  request_id, landed_at, event_ts, pickup_location_id, dropoff_location_id, estimated_fare_amount,
  count(*) OVER (PARTITION BY request_id) AS delivery_count
FROM request_deliveries
WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY request_id
  ORDER BY landed_at, event_ts NULLS LAST, pickup_location_id NULLS LAST,
    dropoff_location_id NULLS LAST, estimated_fare_amount NULLS LAST
) = 1
