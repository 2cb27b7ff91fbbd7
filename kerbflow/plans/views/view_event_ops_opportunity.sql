-- Where to send cars after games. Flows are per venue, so teams that share one repeat its figures.
WITH teams AS (
  SELECT
    venue_name,
    league,
    team_name,
    sum(pickup_trip_count) AS pickups,
    avg(demand_lift_pct) AS lift,
    avg(event_day_lift_vs_avg_hour_pct) AS lift_within_game
  FROM {gold_event_trend}
  WHERE catchment_type = 'primary' AND event_phase = 'Post-event'
  GROUP BY ALL
),
venues AS (
  SELECT
    venue_name,
    sum(trip_count) AS trips,
    sum(avg_total_amount * trip_count) AS revenue,
    sum(avg_trip_duration_minutes * trip_count) AS minutes
  FROM {gold_event_od_flows}
  WHERE catchment_type = 'primary' AND flow_window = 'Post-event outbound'
  GROUP BY ALL
)
SELECT
  venue_name,
  league,
  team_name,
  pickups AS post_event_pickups,
  {rounded}(lift) AS avg_post_event_demand_lift_pct,
  {rounded}(lift_within_game) AS avg_event_day_lift_pct,
  trips AS post_event_outbound_trips,
  {rounded}(revenue / trips) AS weighted_avg_trip_amount,
  {rounded}(minutes / trips) AS weighted_avg_duration_minutes,
  {rounded}(revenue) AS estimated_post_event_revenue,
  CASE
    WHEN {at_least}(lift, 50) AND trips >= 100 THEN 'High Priority'
    WHEN {at_least}(lift, 20) OR trips >= 100 THEN 'Medium Priority'
    ELSE 'Monitor'
  END AS ops_priority
FROM teams LEFT JOIN venues USING (venue_name)
