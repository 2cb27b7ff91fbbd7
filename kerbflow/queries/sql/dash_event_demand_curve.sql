SELECT
  league, team_name, venue_name, relative_hour_from_start, event_phase,
  round(avg(pickup_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pickup_trips,
  round(favg(demand_lift_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_demand_lift_pct
FROM gold_event_trend
GROUP BY ALL
