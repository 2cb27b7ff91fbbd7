SELECT *
FROM (
  SELECT 'view_executive_kpis', count(*), 7 FROM view_executive_kpis
  UNION ALL SELECT 'view_daily_borough_metrics', count(*), 12 FROM view_daily_borough_metrics
  UNION ALL SELECT 'view_top_demand_zones', count(*), 7 FROM view_top_demand_zones
  UNION ALL SELECT 'view_dow_borough_demand', count(*), 10 FROM view_dow_borough_demand
  UNION ALL SELECT 'view_dim_month', count(*), 4 FROM view_dim_month
  UNION ALL SELECT 'view_dim_borough', count(*), 1 FROM view_dim_borough
  UNION ALL SELECT 'view_weather_summary', count(*), 8 FROM view_weather_summary
  UNION ALL SELECT 'view_weather_sensitive_zones', count(*), 7 FROM view_weather_sensitive_zones
  UNION ALL SELECT 'view_weather_lift_borough', count(*), 9 FROM view_weather_lift_borough
  UNION ALL SELECT 'view_event_trend', count(*), 22 FROM view_event_trend
  UNION ALL SELECT 'view_event_od_flows', count(*), 23 FROM view_event_od_flows
  UNION ALL SELECT 'view_event_ops_opportunity', count(*), 11 FROM view_event_ops_opportunity
  UNION ALL SELECT 'view_live_demand', count(*), 10 FROM view_live_demand
  UNION ALL SELECT 'view_live_zone_summary', count(*), 9 FROM view_live_zone_summary
  UNION ALL SELECT 'view_live_surge_alerts', count(*), 17 FROM view_live_surge_alerts
) AS counts (view_name, row_count, column_count)
