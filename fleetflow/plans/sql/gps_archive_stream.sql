SELECT driver_id, zone, lat, lon, ts AS "timestamp",
       CASE WHEN ts BETWEEN 0 AND 253402300799 THEN CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) END AS event_date
FROM gps
