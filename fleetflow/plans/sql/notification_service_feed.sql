SELECT zone, 'High demand in ' || zone || '! Drivers: ' || active_drivers || ', Requests: ' || ride_requests AS message
FROM balance WHERE zone IS NOT NULL AND ride_requests > 2 * active_drivers
