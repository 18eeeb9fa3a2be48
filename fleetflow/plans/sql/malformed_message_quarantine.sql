SELECT topic, "partition", "offset", reason FROM gps_checked WHERE reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", reason FROM ride_checked WHERE reason IS NOT NULL
