SELECT * FROM silver_gps_all
