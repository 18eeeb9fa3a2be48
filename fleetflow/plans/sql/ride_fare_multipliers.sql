, happened AS (
  SELECT pickup_zone AS zone, "timestamp" AS ts, 1 AS request, NULL AS ping FROM silver_rides WHERE status = 'requested'
  UNION ALL SELECT zone, "timestamp", NULL, 1 FROM silver_gps
),
hour_before AS (
  SELECT DISTINCT zone, ts,
         count(request) OVER (PARTITION BY zone ORDER BY ts RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW) AS ride_requests,
         nullif(count(ping) OVER (PARTITION BY zone ORDER BY ts RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW), 0) AS active_drivers
  FROM happened
)
SELECT r.ride_id, r.pickup_zone, r.dropoff_zone, r."timestamp" AS ride_ts, t.ride_requests, t.active_drivers,
       CASE WHEN t.ride_requests > 2 * t.active_drivers
            THEN CAST(printf('%.1f', t.ride_requests / t.active_drivers::DOUBLE) AS DOUBLE) ELSE 1.0::DOUBLE END AS multiplier
FROM silver_rides r JOIN hour_before t ON t.zone = r.pickup_zone AND t.ts = r."timestamp"
WHERE r.status = 'requested'
