SELECT DISTINCT
  strftime(pickup_date, '%Y-%m') AS year_month,
  year(pickup_date)::INT AS pickup_year,
  pickup_month,
  strftime(pickup_date, '%b %Y') AS month_label
FROM silver_trips
