SELECT venue_name, flow_window, sum(trip_count)::BIGINT AS total_trips, count(*) AS od_pairs
FROM gold_event_od_flows
GROUP BY ALL
