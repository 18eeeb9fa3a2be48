, seen AS (
  SELECT driver_id, zone, "timestamp", unnest(range(("timestamp" + 3599) // 3600, ("timestamp" + 3600) // 3600 + 1)) AS hour FROM silver_gps
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id, hour ORDER BY "timestamp" DESC, zone DESC) AS n
  FROM seen WHERE hour * 3600 <= 253402300799
)
SELECT make_timestamp(l.hour * 3600000000) AS snapshot_time, l.zone, count(*) AS online_drivers,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM driven t WHERE t.driver_id = l.driver_id
                                    AND t.start_ts <= l.hour * 3600 AND l.hour * 3600 < t.end_ts)) AS free_drivers
FROM latest l WHERE n = 1 GROUP BY 1, 2
