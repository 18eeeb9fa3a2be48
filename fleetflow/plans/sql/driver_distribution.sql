, latest AS (SELECT driver_id, arg_max(zone, ("timestamp", zone)) AS zone FROM silver_gps GROUP BY driver_id)
SELECT zone, count(*) AS drivers FROM latest GROUP BY zone
