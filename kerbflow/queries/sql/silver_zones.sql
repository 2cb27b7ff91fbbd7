SELECT
  locationid AS location_id,
  trim(borough, ' ') AS borough,
  trim(zone_name, ' ') AS zone_name,
  trim(service_zone, ' ') AS service_zone,
  trim(zone_name, ' ') IN ('Kestrow Airport', 'Lowmarsh Airport', 'Farwick Airport') AS is_airport,
  trim(borough, ' ') = 'Aldermoor' AS is_core
FROM taxi_zones
