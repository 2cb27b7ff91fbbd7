WITH near AS (
  SELECT * FROM silver_sports_events JOIN silver_venue_catchment USING (venue_name)
),
matches AS (
  SELECT *, 'Pre-event inbound' AS flow_window, 'Inbound to venue' AS flow_direction
  FROM near JOIN silver_trips
    ON dropoff_location_id = location_id
    AND pickup_ts >= analysis_window_start_ts AND pickup_ts < event_start_ts_local
  UNION ALL
  SELECT *, 'Post-event outbound', 'Outbound from venue'
  FROM near JOIN silver_trips
    ON pickup_location_id = location_id
    AND pickup_ts >= estimated_event_end_ts_local AND pickup_ts < analysis_window_end_ts
)
SELECT
  event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough,
  event_start_ts_local, estimated_event_end_ts_local, flow_window, flow_direction,
  location_id AS venue_catchment_location_id, zone_name AS venue_catchment_zone, catchment_type,
  pickup_location_id AS origin_location_id,
  pickup_borough AS origin_borough,
  pickup_zone AS origin_zone,
  dropoff_location_id AS destination_location_id,
  dropoff_borough AS destination_borough,
  dropoff_zone AS destination_zone,
  count(DISTINCT trip_id) AS trip_count,
  avg(total_amount) AS avg_total_amount,
  avg(trip_duration_minutes) AS avg_trip_duration_minutes,
  avg(trip_distance_miles) AS avg_trip_distance_miles
FROM matches
GROUP BY ALL
