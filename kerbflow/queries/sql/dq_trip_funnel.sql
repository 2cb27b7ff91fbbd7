SELECT
  rule_no,
  rule_name,
  count(faults) AS raw_rows,
  count(faults[rule_no]) AS failing_rows,
  count(faults[rule_no]) FILTER (list_count(faults[1:rule_no]) = 1) AS first_failing_rows,
  count(faults) FILTER (list_count(faults[1:rule_no]) = 0) AS remaining_rows
FROM (
  VALUES
    (1, 'pickup_missing'), (2, 'dropoff_missing'), (3, 'pickup_too_early'), (4, 'pickup_too_late'),
    (5, 'dropoff_not_after_pickup'), (6, 'pickup_zone_missing'), (7, 'dropoff_zone_missing'),
    (8, 'distance_not_positive'), (9, 'duration_out_of_range'), (10, 'total_invalid')
) AS rules (rule_no, rule_name)
LEFT JOIN trip_faults ON true
GROUP BY rule_no, rule_name
