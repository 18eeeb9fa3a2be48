, candidates AS (
  SELECT r.ride_id, r.pickup_zone, r.dropoff_zone, r."timestamp" AS ride_ts,
         g.driver_id, g.lat, g.lon, g."timestamp" AS ping_ts,
         CAST(round(2 * 6371000.0 * asin(sqrt(
             pow(sin(radians(z.lat - g.lat) / 2), 2)
             + cos(radians(g.lat)) * cos(radians(z.lat)) * pow(sin(radians(z.lon - g.lon) / 2), 2)))) AS BIGINT) AS distance_m
  FROM silver_rides r
  JOIN zones z ON z.zone = r.pickup_zone
  JOIN silver_gps g ON g.zone = r.pickup_zone AND g.lat IS NOT NULL AND g.lon IS NOT NULL
   AND g."timestamp" BETWEEN r."timestamp" - 3600 AND r."timestamp"
  WHERE r.status = 'requested'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ride_id, pickup_zone, dropoff_zone, ride_ts
                               ORDER BY distance_m, driver_id, ping_ts, lat, lon) AS rn
  FROM candidates
),
won AS (SELECT driver_id, count(DISTINCT ping_ts // 3600) AS busy_buckets FROM ranked WHERE rn = 1 GROUP BY driver_id),
online AS (SELECT driver_id, count(DISTINCT "timestamp" // 3600) AS online_buckets FROM silver_gps GROUP BY driver_id)
SELECT o.driver_id, o.online_buckets, coalesce(w.busy_buckets, 0) AS busy_buckets,
       coalesce(w.busy_buckets, 0) / o.online_buckets::DOUBLE AS utilization
FROM online o LEFT JOIN won w USING (driver_id)
