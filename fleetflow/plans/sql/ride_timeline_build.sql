, asked AS (
  SELECT ride_id, min("timestamp") AS requested_ts, count(*) AS requests FROM silver_rides WHERE status = 'requested' GROUP BY 1
), zoned AS (
  SELECT a.*, s.pickup_zone, s.dropoff_zone,
         row_number() OVER (PARTITION BY a.ride_id ORDER BY s.pickup_zone, s.dropoff_zone NULLS LAST) AS n
  FROM asked a JOIN silver_rides s ON s.ride_id = a.ride_id AND s.status = 'requested' AND s."timestamp" = a.requested_ts
), taken AS (
  SELECT z.*, (SELECT min(s."timestamp") FROM silver_rides s WHERE s.ride_id = z.ride_id AND s.status = 'accepted'
               AND s."timestamp" BETWEEN z.requested_ts AND z.requested_ts + 86400) AS accepted_ts
  FROM zoned z WHERE n = 1
), done AS (
  SELECT t.*, (SELECT min(s."timestamp") FROM silver_rides s WHERE s.ride_id = t.ride_id AND s.status = 'completed'
               AND s."timestamp" BETWEEN t.accepted_ts AND t.accepted_ts + 86400) AS completed_ts
  FROM taken t
)
SELECT ride_id, pickup_zone, dropoff_zone, requests, requested_ts, accepted_ts, completed_ts,
       accepted_ts - requested_ts AS wait_s, completed_ts - accepted_ts AS trip_s,
       CAST(DATE '1970-01-01' + CAST(requested_ts // 86400 AS INTEGER) AS DATE) AS request_date
FROM done
