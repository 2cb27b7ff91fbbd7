-- The calendar months that have trips, for dashboard filters.
SELECT
  date_format(first_day, 'yyyy-MM') AS year_month,
  year(first_day) AS pickup_year,
  month(first_day) AS pickup_month,
  date_format(first_day, 'MMM yyyy') AS month_label
FROM (SELECT DISTINCT trunc(pickup_date, 'month') AS first_day FROM {gold_borough_day_rollup})
