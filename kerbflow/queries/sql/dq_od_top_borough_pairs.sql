SELECT
  venue_name, flow_window, origin_borough, destination_borough,
  sum(trip_count)::BIGINT AS total_trips
FROM gold_event_od_flows
GROUP BY ALL
ORDER BY
  total_trips DESC, venue_name, flow_window, origin_borough NULLS LAST,
  destination_borough NULLS LAST
LIMIT 50
