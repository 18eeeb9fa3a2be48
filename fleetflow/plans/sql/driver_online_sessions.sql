, o AS (
  SELECT driver_id, zone, "timestamp",
         CASE WHEN lag("timestamp") OVER (PARTITION BY driver_id ORDER BY "timestamp") IS NULL
                OR "timestamp" - lag("timestamp") OVER (PARTITION BY driver_id ORDER BY "timestamp") > 600 THEN 1 ELSE 0 END AS starts
  FROM silver_gps
),
s AS (SELECT *, sum(starts) OVER (PARTITION BY driver_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT driver_id, make_timestamp(min("timestamp") * 1000000) AS session_start, make_timestamp(max("timestamp") * 1000000) AS session_end,
       count(*) AS pings, count(DISTINCT zone) AS zones
FROM s GROUP BY driver_id, session
