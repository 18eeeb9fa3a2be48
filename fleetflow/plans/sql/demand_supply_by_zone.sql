SELECT zone, ride_requests, active_drivers FROM balance
