SELECT
  event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough,
  event_start_ts_local, estimated_event_end_ts_local, bucket_start_ts, bucket_end_ts,
  relative_hour_from_start, event_phase, venue_catchment_location_id, venue_catchment_zone,
  catchment_type, pickup_trip_count,
  round(baseline_avg_trip_count::DECIMAL(38, 9), 2)::DOUBLE AS baseline_avg_trip_count,
  round(demand_lift_pct::DECIMAL(38, 9), 2)::DOUBLE AS demand_lift_pct,
  demand_lift_band,
  round(event_day_avg_hourly_trip_count::DECIMAL(38, 9), 2)::DOUBLE
    AS event_day_avg_hourly_trip_count,
  round(event_day_lift_vs_avg_hour_pct::DECIMAL(38, 9), 2)::DOUBLE AS event_day_lift_vs_avg_hour_pct
FROM gold_event_trend
