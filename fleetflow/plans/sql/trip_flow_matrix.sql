SELECT pickup_zone, dropoff_zone, count(DISTINCT ride_id) AS rides, count(*) AS requests
FROM silver_rides WHERE status = 'requested' GROUP BY pickup_zone, dropoff_zone
