SELECT DISTINCT pickup_borough FROM silver_trips WHERE pickup_borough IS NOT NULL
