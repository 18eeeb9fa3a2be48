SELECT pickup_zone AS zone,
       count(*) FILTER (WHERE status = 'requested') AS requested,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'completed') AS completed
FROM silver_rides GROUP BY pickup_zone
