SELECT zone, ride_requests FROM demand
