SELECT
  location_id, borough, zone_name, service_zone,
  regexp_matches(
    lower(coalesce(zone_name, '')), 'highmarket|lantern|tidewright|copperleaf|marlspike|old rope'
  ) AS name_matches,
  coalesce(borough, '') IN ('Aldermoor', 'Brackwell', 'Norhollow', 'Quillhaven') AS in_venue_borough
FROM silver_zones
WHERE name_matches OR in_venue_borough
