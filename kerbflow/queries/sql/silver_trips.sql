SELECT
  sha256(concat_ws(
    '||', vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
    trip_distance, total_amount
  )) AS trip_id,
  vendorid AS vendor_id,
  tpep_pickup_datetime AS pickup_ts,
  tpep_dropoff_datetime AS dropoff_ts,
  pickup_ts::DATE AS pickup_date,
  hour(pickup_ts)::INT AS pickup_hour,
  (dayofweek(pickup_ts) + 1)::INT AS pickup_day_of_week,
  month(pickup_ts)::INT AS pickup_month,
  pulocationid AS pickup_location_id,
  dolocationid AS dropoff_location_id,
  passenger_count,
  trip_distance AS trip_distance_miles,
  ratecodeid AS rate_code_id,
  payment_type, fare_amount, extra AS extra_amount, mta_tax AS mta_tax_amount, tip_amount,
  tolls_amount, improvement_surcharge, total_amount,
  file_year AS source_year,
  file_month AS source_month,
  date_diff('second', pickup_ts, dropoff_ts) / 60 AS trip_duration_minutes,
  trip_distance / (trip_duration_minutes / 60) AS avg_speed_mph,
  p.borough AS pickup_borough, p.zone_name AS pickup_zone, p.service_zone AS pickup_service_zone,
  p.is_airport AS pickup_is_airport, p.is_core AS pickup_is_core,
  d.borough AS dropoff_borough, d.zone_name AS dropoff_zone, d.service_zone AS dropoff_service_zone,
  d.is_airport AS dropoff_is_airport, d.is_core AS dropoff_is_core
FROM taxi_trips
LEFT JOIN silver_zones p ON p.location_id = pulocationid
LEFT JOIN silver_zones d ON d.location_id = dolocationid
WHERE pickup_ts >= TIMESTAMP '2020-01-01' AND pickup_ts < TIMESTAMP '2025-02-01'
  AND trip_duration_minutes BETWEEN 1 AND 240
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  AND trip_distance > 0 AND total_amount >= 0
