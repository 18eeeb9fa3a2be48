SELECT * FROM silver_gps
