SELECT
  *,
  [
    if(tpep_pickup_datetime IS NULL, 'pickup_missing', NULL),
    if(tpep_dropoff_datetime IS NULL, 'dropoff_missing', NULL),
    if(tpep_pickup_datetime < TIMESTAMP '2020-01-01', 'pickup_too_early', NULL),
    if(tpep_pickup_datetime >= TIMESTAMP '2025-02-01', 'pickup_too_late', NULL),
    if(tpep_dropoff_datetime <= tpep_pickup_datetime, 'dropoff_not_after_pickup', NULL),
    if(pulocationid IS NULL, 'pickup_zone_missing', NULL),
    if(dolocationid IS NULL, 'dropoff_zone_missing', NULL),
    if(trip_distance > 0, NULL, 'distance_not_positive'),
    if(
      date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) NOT BETWEEN 60 AND 14400,
      'duration_out_of_range', NULL
    ),
    if(total_amount >= 0, NULL, 'total_invalid')
  ] AS faults
FROM taxi_trips
