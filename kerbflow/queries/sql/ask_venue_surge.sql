SELECT
  catchment_type,
  relative_hour_from_start,
  count(DISTINCT event_id) AS event_count,
  round(avg(pickup_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pickup_trips,
  round(favg(baseline_avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_baseline_trips,
  round(favg(demand_lift_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_demand_lift_pct
FROM gold_event_trend
WHERE team_name = 'Aldermoor Comets' AND venue_name = 'Lantern Hall'
GROUP BY ALL
