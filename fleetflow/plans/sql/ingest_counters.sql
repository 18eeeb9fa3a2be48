SELECT 'gps_topic' AS topic, count(*) AS processed_messages,
       count(*) FILTER (WHERE driver_id IS NOT NULL OR zone IS NOT NULL OR lat IS NOT NULL OR lon IS NOT NULL OR ts IS NOT NULL) AS decoded_rows,
       CAST(NULL AS BIGINT) AS requested_rides
FROM gps
UNION ALL
SELECT 'rides_topic', count(*),
       count(*) FILTER (WHERE ride_id IS NOT NULL OR pickup_zone IS NOT NULL OR dropoff_zone IS NOT NULL OR status IS NOT NULL OR ts IS NOT NULL),
       count(*) FILTER (WHERE status = 'requested')
FROM rides
