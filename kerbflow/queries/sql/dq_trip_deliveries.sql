WITH raw AS (
  SELECT file_year, file_month, count(*) AS raw_rows FROM taxi_trips GROUP BY ALL
)
SELECT
  file_year,
  file_month,
  raw_rows,
  count(trip_id) AS clean_rows,
  round((100 * count(trip_id) / raw_rows)::DECIMAL(38, 9), 2)::DOUBLE AS clean_pct,
  count(trip_id) FILTER ([year(pickup_ts), pickup_month] < [file_year, file_month])
    AS filed_late_rows,
  count(trip_id) FILTER ([year(pickup_ts), pickup_month] > [file_year, file_month])
    AS filed_early_rows,
  min(pickup_date) AS first_pickup_date,
  max(pickup_date) AS last_pickup_date
FROM raw
LEFT JOIN silver_trips ON source_year = file_year AND source_month = file_month
GROUP BY file_year, file_month, raw_rows
