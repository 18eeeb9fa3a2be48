SELECT * FROM trends_daily
