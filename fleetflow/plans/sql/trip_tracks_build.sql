, points AS (
  SELECT t.ride_id, g.lat, g.lon,
         lag(g.lat) OVER o AS lat0, lag(g.lon) OVER o AS lon0
  FROM driven t JOIN silver_gps g ON g.driver_id = t.driver_id AND g."timestamp" BETWEEN t.start_ts AND t.end_ts
  WHERE g.lat IS NOT NULL AND g.lon IS NOT NULL AND NOT (g.lat = 0 AND g.lon = 0)
  WINDOW o AS (PARTITION BY t.ride_id ORDER BY g."timestamp", g.lat, g.lon)
),
along AS (
  SELECT ride_id, count(*) AS pings, coalesce(sum(2 * 6371000 * asin(sqrt(
           pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))), 0) AS distance_m
  FROM points GROUP BY 1
)
SELECT t.*, coalesce(a.pings, 0) AS pings, a.distance_m,
       CAST(DATE '1970-01-01' + CAST(t.start_ts // 86400 AS INTEGER) AS DATE) AS trip_date
FROM driven t LEFT JOIN along a ON a.ride_id = t.ride_id
