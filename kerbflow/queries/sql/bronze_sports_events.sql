SELECT * FROM sports_events
