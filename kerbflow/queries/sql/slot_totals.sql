-- A slot's mean as a fraction of whole numbers, so that a lift on a threshold is exactly on it.
SELECT
  pickup_month, pickup_day_of_week, pickup_hour, pickup_location_id,
  avg_trip_count AS slot_mean,
  p90_trip_count AS slot_p90,
  observed_days AS slot_days,
  round(avg_trip_count * observed_days)::BIGINT AS slot_trips
FROM gold_demand_baseline
