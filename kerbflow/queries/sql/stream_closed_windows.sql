-- An extract is taken as one micro-batch, so none of its requests is late.
SELECT * EXCLUDE (estimated_fare_total)
FROM stream_window_counts
WHERE window_end_ts + INTERVAL 10 MINUTES <= (SELECT max(event_ts) FROM request_deliveries)
