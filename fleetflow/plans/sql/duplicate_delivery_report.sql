, recs AS (SELECT topic, "partition", "offset", "value", "timestamp" FROM gps_feed UNION ALL SELECT topic, "partition", "offset", "value", "timestamp" FROM ride_feed)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM recs GROUP BY topic, "partition", "value", "timestamp" HAVING count(*) >= 2
