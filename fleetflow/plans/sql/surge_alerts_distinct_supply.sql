, dsupply AS (SELECT zone, count(DISTINCT driver_id) AS active_drivers FROM gps GROUP BY zone)
SELECT d.zone, d.ride_requests, s.active_drivers
FROM demand d JOIN dsupply s ON d.zone = s.zone
WHERE d.ride_requests > 2 * s.active_drivers
