SELECT zone AS key, json_merge_patch('{}', json_object('zone', zone, 'ride_requests', ride_requests, 'active_drivers', active_drivers))::VARCHAR AS value
FROM balance WHERE zone IS NOT NULL AND ride_requests > 2 * active_drivers
