SELECT pickup_borough, count(*) AS trip_count FROM silver_trips GROUP BY ALL
