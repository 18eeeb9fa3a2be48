, s AS (
  SELECT *, epoch(window_start) // 3600 - row_number() OVER (PARTITION BY zone ORDER BY window_start) AS run
  FROM trends_hourly WHERE is_surge
)
SELECT zone, min(window_start) AS episode_start, max(window_start) + INTERVAL 1 HOUR AS episode_end,
       count(*) AS hours, CAST(sum(ride_requests) AS BIGINT) AS requests, max(multiplier) AS peak_multiplier
FROM s GROUP BY zone, run
