SELECT * FROM trends_hourly
