SELECT 'gps_data' AS table_name, count(*) AS rows FROM gps_feed
UNION ALL
SELECT 'rides_data', count(*) FROM ride_feed
