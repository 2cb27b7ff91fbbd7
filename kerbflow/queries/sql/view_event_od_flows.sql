SELECT * EXCLUDE (venue_catchment_location_id) REPLACE (
  round(avg_total_amount::DECIMAL(38, 9), 2)::DOUBLE AS avg_total_amount,
  round(avg_trip_duration_minutes::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_duration_minutes,
  round(avg_trip_distance_miles::DECIMAL(38, 9), 2)::DOUBLE AS avg_trip_distance_miles
)
FROM gold_event_od_flows
