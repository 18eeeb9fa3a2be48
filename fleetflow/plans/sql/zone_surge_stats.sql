SELECT zone, count(*) AS windows, count(*) FILTER (WHERE is_surge) AS surge_windows,
       count(*) FILTER (WHERE active_drivers IS NULL) AS no_supply_windows,
       CAST(sum(ride_requests) AS BIGINT) AS total_requests, max(multiplier) AS max_multiplier
FROM trends_daily GROUP BY zone
