, online AS (SELECT DISTINCT driver_id, "timestamp" // 3600 AS hour FROM silver_gps),
busy AS (
  SELECT o.driver_id, count(DISTINCT s.second) AS busy_seconds
  FROM online o JOIN driven t ON t.driver_id = o.driver_id AND t.start_ts < (o.hour + 1) * 3600 AND t.end_ts > o.hour * 3600,
       unnest(range(greatest(t.start_ts, o.hour * 3600), least(t.end_ts, (o.hour + 1) * 3600))) AS s(second)
  GROUP BY 1
),
counted AS (SELECT driver_id, count(*) AS trips FROM driven GROUP BY 1)
SELECT o.driver_id, count(*) AS online_hours, coalesce(any_value(c.trips), 0) AS trips,
       coalesce(any_value(b.busy_seconds), 0) AS busy_seconds,
       coalesce(any_value(b.busy_seconds), 0) / (3600.0 * count(*)) AS utilization
FROM online o LEFT JOIN busy b ON b.driver_id = o.driver_id LEFT JOIN counted c ON c.driver_id = o.driver_id
GROUP BY o.driver_id
