WITH texts AS (
  SELECT
    *,
    map_from_entries(list_transform(
      list_filter(json_keys(object), lambda k: json_type(object -> k) = 'VARCHAR'),
      lambda k: (k, object ->> k)
    )) AS quoted,
    map_from_entries(list_transform(
      list_filter(json_keys(object), lambda k: regexp_full_match(object -> k, '-?\d+|"\d+"')),
      lambda k: (k, object ->> k)
    )) AS whole,
    map_from_entries(list_transform(
      list_filter(
        json_keys(object),
        lambda k: regexp_full_match(object ->> k, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
      ),
      lambda k: (k, object ->> k)
    )) AS numbers
  FROM request_lines
)
SELECT
  file_name,
  line_no,
  object IS NULL AS is_malformed,
  quoted['request_id'] AS request_id,
  CASE
    WHEN strftime(try_cast(quoted['event_ts'] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
      = quoted['event_ts']
    THEN try_cast(quoted['event_ts'] AS TIMESTAMP)
  END AS event_ts,
  try_cast(whole['pickup_location_id'] AS BIGINT) AS pickup_location_id,
  try_cast(whole['dropoff_location_id'] AS BIGINT) AS dropoff_location_id,
  try_cast(whole['passenger_count'] AS INT) AS passenger_count,
  quoted['requested_vehicle_type'] AS requested_vehicle_type,
  numbers['estimated_distance_miles']::DOUBLE AS estimated_distance_miles,
  numbers['estimated_fare_amount']::DOUBLE AS estimated_fare_amount,
  quoted['request_status'] AS request_status,
  quoted['schema_version'] AS schema_version,
  quoted['scenario'] AS scenario
FROM texts
