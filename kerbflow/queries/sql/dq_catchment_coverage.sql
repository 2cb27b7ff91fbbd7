SELECT venue_name, count(*) AS mapped_zone_count, count(*) - count(zone_name) AS missing_zone_rows
FROM silver_venue_catchment
GROUP BY ALL
