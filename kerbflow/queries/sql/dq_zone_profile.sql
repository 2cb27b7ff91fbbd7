SELECT
  borough,
  service_zone,
  count(*) AS zone_count,
  (SELECT count(*) FROM taxi_zones) AS total_rows,
  (SELECT count(DISTINCT locationid) FROM taxi_zones) AS distinct_location_ids
FROM silver_zones
GROUP BY 1, 2
