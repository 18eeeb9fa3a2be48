SELECT * FROM silver_rides_all
