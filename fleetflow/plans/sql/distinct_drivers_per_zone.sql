SELECT zone, count(DISTINCT driver_id) AS active_drivers FROM gps GROUP BY zone
