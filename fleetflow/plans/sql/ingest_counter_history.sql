, records AS (
  SELECT 'gps_topic' AS topic, CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS batch_date, CAST(NULL AS BIGINT) AS requested,
         driver_id IS NOT NULL OR zone IS NOT NULL OR lat IS NOT NULL OR lon IS NOT NULL OR ts IS NOT NULL AS decoded
  FROM gps
  UNION ALL
  SELECT 'rides_topic', CAST(record_ts AT TIME ZONE 'UTC' AS DATE), CAST(coalesce(status = 'requested', false) AS BIGINT),
         ride_id IS NOT NULL OR pickup_zone IS NOT NULL OR dropoff_zone IS NOT NULL OR status IS NOT NULL OR ts IS NOT NULL
  FROM rides
), daily AS (
  SELECT topic, batch_date, count(*) AS processed_messages, count(*) FILTER (WHERE decoded) AS decoded_rows,
         sum(requested) AS requested_rides
  FROM records GROUP BY ALL
)
SELECT *, sum(processed_messages) OVER so_far AS total_messages, sum(decoded_rows) OVER so_far AS total_decoded,
       sum(requested_rides) OVER so_far AS total_requested
FROM daily
WINDOW so_far AS (PARTITION BY topic ORDER BY batch_date)
