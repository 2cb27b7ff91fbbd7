SELECT
  event_id, event_name, venue_name, flow_window, origin_location_id, origin_zone,
  destination_location_id, destination_zone, trip_count, avg_total_amount, avg_trip_duration_minutes
FROM view_event_od_flows
ORDER BY trip_count DESC, event_id, flow_window, origin_location_id, destination_location_id
LIMIT 50
