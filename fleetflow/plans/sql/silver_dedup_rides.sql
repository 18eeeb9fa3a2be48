SELECT * FROM silver_rides
