SELECT
  landed_at::DATE AS landed_date,
  count(*) AS delivery_count,
  count(*) - count(event_ts) AS untimed_count,
  count(*) FILTER (delay < 0) AS early_count,
  count(*) FILTER (delay > 10 * 60) AS late_count,
  count(*) FILTER (delay > 24 * 3600) AS beyond_horizon_count,
  round(avg(delay)::DECIMAL(38, 9), 2)::DOUBLE AS avg_delay_seconds,
  max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('second', event_ts, landed_at) AS delay FROM request_deliveries)
GROUP BY ALL
