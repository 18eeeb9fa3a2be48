SELECT zone || ',' || ride_requests || ',' || active_drivers AS line
FROM balance WHERE zone IS NOT NULL AND ride_requests > 2 * active_drivers
