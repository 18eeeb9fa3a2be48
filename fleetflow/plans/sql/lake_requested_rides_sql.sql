SELECT pickup_zone AS zone, count(*) AS total_rides FROM rides WHERE status = 'requested' GROUP BY pickup_zone
