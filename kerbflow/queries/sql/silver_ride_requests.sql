SELECT
  request_id, event_ts, event_ts::DATE AS event_date, hour(event_ts)::INT AS event_hour,
  pickup_location_id, p.borough AS pickup_borough, p.zone_name AS pickup_zone,
  dropoff_location_id, d.borough AS dropoff_borough, d.zone_name AS dropoff_zone,
  passenger_count, requested_vehicle_type, estimated_distance_miles, estimated_fare_amount,
  request_status, schema_version
FROM bronze_ride_requests
LEFT JOIN silver_zones p ON p.location_id = pickup_location_id
LEFT JOIN silver_zones d ON d.location_id = dropoff_location_id
