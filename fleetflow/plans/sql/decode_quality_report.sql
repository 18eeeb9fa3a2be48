, g AS (
  SELECT topic, count(*) AS records, count(*) FILTER (WHERE malformed) AS malformed,
         count(*) FILTER (WHERE driver_id IS NULL) AS missing_id, count(*) FILTER (WHERE zone IS NULL) AS missing_zone,
         count(*) FILTER (WHERE ts IS NULL) AS missing_timestamp
  FROM gps GROUP BY topic
),
r AS (
  SELECT topic, count(*) AS records, count(*) FILTER (WHERE malformed) AS malformed,
         count(*) FILTER (WHERE ride_id IS NULL) AS missing_id, count(*) FILTER (WHERE pickup_zone IS NULL) AS missing_zone,
         count(*) FILTER (WHERE ts IS NULL) AS missing_timestamp
  FROM rides GROUP BY topic
),
rep AS (
  SELECT topic, CAST(sum(n - 1) AS BIGINT) AS repeated FROM (
    SELECT topic, count(*) AS n FROM gps_feed GROUP BY topic, "partition", "value", "timestamp"
    UNION ALL
    SELECT topic, count(*) AS n FROM ride_feed GROUP BY topic, "partition", "value", "timestamp") GROUP BY topic
)
SELECT q.*, rep.repeated FROM (SELECT * FROM g UNION ALL SELECT * FROM r) q JOIN rep USING (topic)
