SELECT
  origin_location_id, origin_zone, destination_location_id, destination_zone,
  sum(trip_count)::BIGINT AS total_trips,
  count(DISTINCT event_id) AS event_count
FROM gold_event_od_flows
WHERE team_name = 'Aldermoor Comets'
GROUP BY ALL
ORDER BY total_trips DESC, origin_location_id, destination_location_id
LIMIT 20
