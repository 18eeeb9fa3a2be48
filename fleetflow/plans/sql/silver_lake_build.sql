SELECT 'silver_gps' AS table_name, event_date, count(*) AS rows FROM silver_gps GROUP BY event_date
UNION ALL
SELECT 'silver_rides', event_date, count(*) FROM silver_rides GROUP BY event_date
