SELECT pickup_zone, pickup_borough, count(*) AS trip_count
FROM silver_trips
GROUP BY ALL
ORDER BY trip_count DESC, pickup_zone NULLS LAST, pickup_borough NULLS LAST
LIMIT 20
