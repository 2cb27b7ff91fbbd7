SELECT * FROM explained_surges WHERE window_start_ts >= TIMESTAMP '2025-01-17 18:00:00'
