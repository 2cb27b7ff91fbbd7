SELECT venue_name, location_id, borough, zone_name, service_zone, catchment_type
FROM venue_catchment LEFT JOIN silver_zones USING (location_id)
