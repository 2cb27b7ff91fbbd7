SELECT
  venue_name,
  event_phase,
  count(*) AS trend_rows,
  round(avg(pickup_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_pickup_trips,
  round(favg(baseline_avg_trip_count)::DECIMAL(38, 9), 2)::DOUBLE AS avg_baseline_trips,
  round(favg(demand_lift_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_demand_lift_pct,
  round(favg(event_day_lift_vs_avg_hour_pct)::DECIMAL(38, 9), 2)::DOUBLE AS avg_event_day_lift_pct
FROM gold_event_trend
GROUP BY ALL
