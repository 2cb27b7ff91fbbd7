WITH game_free AS (
  SELECT
    pickup_location_id AS venue_catchment_location_id, pickup_month AS bucket_month,
    pickup_day_of_week AS bucket_day_of_week, pickup_hour AS bucket_hour,
    avg(trip_count) AS game_free_mean
  FROM gold_zone_hour_demand
  ANTI JOIN gold_event_trend
    ON venue_catchment_location_id = pickup_location_id
    AND bucket_start_ts::DATE = pickup_date AND bucket_hour = pickup_hour
  GROUP BY 1, 2, 3, 4
)
SELECT
  venue_name,
  catchment_type,
  event_phase,
  count(*) AS game_hours,
  sum(pickup_trip_count)::BIGINT AS trip_count,
  round((100 * (trip_count / fsum(baseline_avg_trip_count) - 1))::DECIMAL(38, 9), 2)::DOUBLE
    AS demand_lift_pct,
  round((100 * (trip_count / fsum(game_free_mean) - 1))::DECIMAL(38, 9), 2)::DOUBLE
    AS game_free_lift_pct
FROM gold_event_trend
JOIN game_free USING (venue_catchment_location_id, bucket_month, bucket_day_of_week, bucket_hour)
WHERE pickup_trip_count > 0
GROUP BY venue_name, catchment_type, event_phase
