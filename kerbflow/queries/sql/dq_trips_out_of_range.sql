SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS raw_rows, 0::BIGINT AS clean_rows
FROM taxi_trips
WHERE pickup_date NOT BETWEEN DATE '2020-01-01' AND DATE '2025-01-31'
GROUP BY pickup_date
