SELECT * EXCLUDE (faults), list_aggregate(faults, 'string_agg', ',') AS reasons
FROM trip_faults
WHERE list_count(faults) > 0
