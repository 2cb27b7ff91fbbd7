SELECT * EXCLUDE (landed_at) FROM request_deliveries
