-- The zone-to-zone flows around every game, rounded for display.
SELECT
  * EXCEPT (
    venue_catchment_location_id, _updated_ts,
    avg_total_amount, avg_trip_duration_minutes, avg_trip_distance_miles
  ),
  {rounded}(avg_total_amount) AS avg_total_amount,
  {rounded}(avg_trip_duration_minutes) AS avg_trip_duration_minutes,
  {rounded}(avg_trip_distance_miles) AS avg_trip_distance_miles
FROM {gold_event_od_flows}
