, judged AS (
  SELECT 'gps_topic' AS topic, ts, reason FROM gps_checked UNION ALL SELECT 'rides_topic', ts, reason FROM ride_checked
),
archived AS (
  SELECT topic, CASE WHEN ts BETWEEN 0 AND 253402300799 THEN CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) END AS event_date,
         count(*) AS bronze_rows, count(reason) AS rejected
  FROM judged GROUP BY ALL
),
unique_rows AS (
  SELECT 'gps_topic' AS topic, event_date, count(*) AS silver_rows FROM silver_gps GROUP BY ALL
  UNION ALL SELECT 'rides_topic', event_date, count(*) FROM silver_rides GROUP BY ALL
),
all_rows AS (
  SELECT 'gps_topic' AS topic, event_date, count(*) AS normal_rows FROM silver_gps_all GROUP BY ALL
  UNION ALL SELECT 'rides_topic', event_date, count(*) FROM silver_rides_all GROUP BY ALL
)
SELECT a.topic, a.event_date, a.bronze_rows, a.rejected, coalesce(n.normal_rows - u.silver_rows, 0) AS repeats, coalesce(u.silver_rows, 0) AS silver_rows
FROM archived a LEFT JOIN unique_rows u USING (topic, event_date) LEFT JOIN all_rows n USING (topic, event_date)
