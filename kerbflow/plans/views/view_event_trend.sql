-- The hourly demand curve of every game and catchment zone, rounded for display.
SELECT
  event_id, league, team_name, opponent_name, event_name, venue_name, venue_borough,
  event_start_ts_local, estimated_event_end_ts_local,
  bucket_start_ts, bucket_end_ts, relative_hour_from_start, event_phase,
  venue_catchment_location_id, venue_catchment_zone, catchment_type,
  pickup_trip_count,
  {rounded}(baseline_avg_trip_count) AS baseline_avg_trip_count,
  {rounded}(demand_lift_pct) AS demand_lift_pct,
  demand_lift_band,
  {rounded}(event_day_avg_hourly_trip_count) AS event_day_avg_hourly_trip_count,
  {rounded}(event_day_lift_vs_avg_hour_pct) AS event_day_lift_vs_avg_hour_pct
FROM {gold_event_trend}
