SELECT
  origin_borough,
  sum(if(destination_borough = 'Aldermoor', trip_count, 0))::BIGINT AS to_aldermoor,
  sum(if(destination_borough = 'Brackwell', trip_count, 0))::BIGINT AS to_brackwell,
  sum(if(destination_borough = 'Quillhaven', trip_count, 0))::BIGINT AS to_quillhaven,
  sum(if(destination_borough = 'Norhollow', trip_count, 0))::BIGINT AS to_norhollow,
  sum(if(destination_borough = 'Selkmere', trip_count, 0))::BIGINT AS to_selkmere,
  sum(if(destination_borough = 'Farwick', trip_count, 0))::BIGINT AS to_farwick,
  sum(trip_count)::BIGINT
    - (to_aldermoor + to_brackwell + to_quillhaven + to_norhollow + to_selkmere + to_farwick)
    AS to_other,
  sum(trip_count)::BIGINT AS total_trips
FROM gold_event_od_flows
GROUP BY origin_borough
