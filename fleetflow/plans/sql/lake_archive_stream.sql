, d AS (
  SELECT 'gps_data' AS table_name, CASE WHEN ts BETWEEN 0 AND 253402300799 THEN CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) END AS event_date FROM gps
  UNION ALL
  SELECT 'rides_data', CASE WHEN ts BETWEEN 0 AND 253402300799 THEN CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) END FROM rides
)
SELECT table_name, event_date, count(*) AS rows FROM d GROUP BY table_name, event_date
