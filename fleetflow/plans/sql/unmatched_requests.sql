, req AS (SELECT DISTINCT ride_id, pickup_zone, dropoff_zone, "timestamp" AS ride_ts FROM silver_rides WHERE status = 'requested'),
hits AS (
  SELECT DISTINCT r.ride_id, r.pickup_zone, r.dropoff_zone, r.ride_ts
  FROM req r JOIN zones z ON z.zone = r.pickup_zone
  JOIN silver_gps g ON g.zone = r.pickup_zone AND g.lat IS NOT NULL AND g.lon IS NOT NULL
   AND g."timestamp" BETWEEN r.ride_ts - 3600 AND r.ride_ts
)
SELECT r.ride_id, r.pickup_zone, r.dropoff_zone, r.ride_ts,
       CASE WHEN NOT EXISTS (SELECT 1 FROM zones z WHERE z.zone = r.pickup_zone) THEN 'no_zone_point' ELSE 'no_recent_ping' END AS reason
FROM req r
WHERE NOT EXISTS (
  SELECT 1 FROM hits h WHERE h.ride_id = r.ride_id AND h.pickup_zone = r.pickup_zone
    AND h.dropoff_zone IS NOT DISTINCT FROM r.dropoff_zone AND h.ride_ts = r.ride_ts)
