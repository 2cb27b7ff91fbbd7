SELECT * FROM taxi_zones
