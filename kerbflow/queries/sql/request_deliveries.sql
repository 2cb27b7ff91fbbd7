SELECT * REPLACE (
  CASE WHEN strftime(try_cast(event_ts AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = event_ts
    THEN try_cast(event_ts AS TIMESTAMP) END AS event_ts
)
FROM ride_requests
