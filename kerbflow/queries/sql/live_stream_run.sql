SELECT 'bronze_ride_requests' AS table_name, count(*) AS row_count, count(*) AS request_count
FROM bronze_ride_requests
UNION ALL
SELECT 'silver_ride_requests', count(*), count(*)
FROM silver_ride_requests
UNION ALL
SELECT 'live_demand_vs_baseline', count(*), coalesce(sum(live_request_count), 0)::BIGINT
FROM live_demand_vs_baseline
UNION ALL
SELECT 'live_surge_alerts', count(*), coalesce(sum(live_request_count), 0)::BIGINT
FROM live_surge_alerts
