SELECT
  event_id,
  venue_catchment_location_id,
  relative_hour_from_start,
  bucket_start_ts,
  event_phase,
  count(pickup_ts) AS exact_trip_count,
  any_value(pickup_trip_count) AS clock_hour_trip_count,
  exact_trip_count - clock_hour_trip_count AS count_difference
FROM gold_event_trend
LEFT JOIN silver_trips
  ON pickup_location_id = venue_catchment_location_id
  AND pickup_ts >= bucket_start_ts AND pickup_ts < bucket_end_ts
GROUP BY 1, 2, 3, 4, 5
