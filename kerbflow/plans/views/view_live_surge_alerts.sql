-- The explained surge alerts, with a lift that matches the displayed ratio.
SELECT
  window_start_ts, window_end_ts, pickup_location_id, pickup_borough, pickup_zone,
  live_request_count, baseline_avg_trip_count, demand_ratio,
  round(100 * (demand_ratio - 1)) AS demand_lift_pct,
  anomaly_band,
  related_event_id, related_event_name, related_venue_name, event_phase,
  station_id, weather_condition, alert_reason
FROM {live_surge_alerts}
