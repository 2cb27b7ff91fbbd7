-- The average day per calendar month, pickup borough and day of the week.
WITH weekdays AS (
  SELECT
    date_format(pickup_date, 'yyyy-MM') AS year_month,
    pickup_borough,
    dayofweek(pickup_date) AS pickup_day_of_week,
    date_format(pickup_date, 'EEEE') AS day_of_week_name,
    weekday(pickup_date) + 1 AS day_of_week_sort,
    sum(trip_count) AS total_trip_count,
    count(*) AS observed_days,
    sum(total_revenue_amount) AS revenue
  FROM {gold_borough_day_rollup}
  GROUP BY ALL
)
SELECT
  * EXCEPT (revenue),
  {rounded}(total_trip_count / observed_days) AS avg_daily_trip_count,
  {rounded}(revenue / observed_days) AS avg_daily_revenue,
  {rounded}(revenue / total_trip_count) AS avg_trip_amount
FROM weekdays
