WITH running AS (
  SELECT DISTINCT
    time_bucket(INTERVAL 15 MINUTES, event_ts) AS window_start_ts,
    pickup_location_id,
    landed_at,
    count(*) OVER (PARTITION BY window_start_ts, pickup_location_id ORDER BY landed_at) AS so_far
  FROM request_deliveries
),
judged AS (
  SELECT
    r.*,
    slot_mean / 4 AS baseline_avg_trip_count,
    round((4 * so_far * slot_days / slot_trips)::DECIMAL(38, 9), 2)::DOUBLE AS demand_ratio
  FROM running r JOIN slot_totals s
    ON s.pickup_location_id = r.pickup_location_id AND pickup_month = month(window_start_ts)
    AND pickup_day_of_week = dayofweek(window_start_ts) + 1 AND pickup_hour = hour(window_start_ts)
)
SELECT
  window_start_ts,
  pickup_location_id,
  CASE
    WHEN demand_ratio >= 2 THEN 'Critical'
    WHEN demand_ratio >= 1.5 THEN 'High'
    ELSE 'Elevated'
  END AS anomaly_band,
  landed_at AS raised_at,
  so_far AS live_request_count,
  baseline_avg_trip_count,
  demand_ratio,
  landed_at >= window_start_ts + INTERVAL 15 MINUTES AS is_after_window
FROM judged
WHERE demand_ratio >= 1.2
WINDOW same_band AS (PARTITION BY window_start_ts, pickup_location_id, anomaly_band)
QUALIFY landed_at = min(landed_at) OVER same_band
