SELECT zone, ride_requests, coalesce(active_drivers, 0) AS active_drivers
FROM balance WHERE zone IS NOT NULL AND ride_requests > 2 * coalesce(active_drivers, 0)
