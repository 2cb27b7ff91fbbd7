WITH after_games AS (
  SELECT
    venue_name, league, team_name,
    sum(pickup_trip_count)::BIGINT AS pickups,
    favg(demand_lift_pct)::DECIMAL(38, 9) AS lift,
    favg(event_day_lift_vs_avg_hour_pct) AS own_lift
  FROM gold_event_trend
  WHERE (event_phase, catchment_type) = ('Post-event', 'primary')
  GROUP BY ALL
),
leaving AS (
  SELECT
    venue_name,
    sum(trip_count)::BIGINT AS trips,
    weighted_avg(avg_total_amount, trip_count) AS amount,
    weighted_avg(avg_trip_duration_minutes, trip_count) AS duration
  FROM gold_event_od_flows
  WHERE (flow_window, catchment_type) = ('Post-event outbound', 'primary')
  GROUP BY ALL
)
SELECT
  venue_name, league, team_name,
  pickups AS post_event_pickups,
  round(lift, 2)::DOUBLE AS avg_post_event_demand_lift_pct,
  round(own_lift::DECIMAL(38, 9), 2)::DOUBLE AS avg_event_day_lift_pct,
  trips AS post_event_outbound_trips,
  round(amount::DECIMAL(38, 9), 2)::DOUBLE AS weighted_avg_trip_amount,
  round(duration::DECIMAL(38, 9), 2)::DOUBLE AS weighted_avg_duration_minutes,
  round((trips * amount)::DECIMAL(38, 9), 2)::DOUBLE AS estimated_post_event_revenue,
  CASE
    WHEN trips >= 100 THEN if(lift >= 50, 'High Priority', 'Medium Priority')
    ELSE if(lift >= 20, 'Medium Priority', 'Monitor')
  END AS ops_priority
FROM after_games LEFT JOIN leaving USING (venue_name)
