-- The boroughs that have pickups, for dashboard filters.
SELECT DISTINCT pickup_borough
FROM {gold_borough_day_rollup}
WHERE pickup_borough IS NOT NULL
