, latest AS (SELECT event_date, driver_id, arg_max(zone, ("timestamp", zone)) AS zone FROM silver_gps GROUP BY event_date, driver_id)
SELECT event_date, zone, count(*) AS drivers FROM latest GROUP BY event_date, zone
