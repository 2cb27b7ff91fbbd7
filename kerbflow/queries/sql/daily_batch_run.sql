SELECT table_name, split_part(table_name, '_', 1) AS layer, row_count
FROM (
  SELECT 'bronze_trips', count(*) FROM bronze_trips
  UNION ALL SELECT 'bronze_zones', count(*) FROM bronze_zones
  UNION ALL SELECT 'bronze_weather', count(*) FROM bronze_weather
  UNION ALL SELECT 'bronze_sports_events', count(*) FROM bronze_sports_events
  UNION ALL SELECT 'silver_zones', count(*) FROM silver_zones
  UNION ALL SELECT 'silver_trips', count(*) FROM silver_trips
  UNION ALL SELECT 'silver_weather', count(*) FROM silver_weather
  UNION ALL SELECT 'silver_sports_events', count(*) FROM silver_sports_events
  UNION ALL SELECT 'silver_venue_catchment', count(*) FROM silver_venue_catchment
  UNION ALL SELECT 'gold_demand_baseline', count(*) FROM gold_demand_baseline
  UNION ALL SELECT 'gold_weather_impact', count(*) FROM gold_weather_impact
  UNION ALL SELECT 'gold_event_trend', count(*) FROM gold_event_trend
  UNION ALL SELECT 'gold_event_od_flows', count(*) FROM gold_event_od_flows
) AS counts (table_name, row_count)
