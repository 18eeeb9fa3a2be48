, latest AS (SELECT driver_id, arg_max(zone, ("timestamp", zone)) AS zone FROM silver_gps GROUP BY driver_id)
SELECT 'surge_trends' AS table_name, count(*) AS rows FROM trends_daily
UNION ALL SELECT 'surge_trends_hourly', count(*) FROM trends_hourly
UNION ALL SELECT 'zone_surge_stats', count(DISTINCT zone) FROM trends_daily
UNION ALL SELECT 'driver_utilization', count(DISTINCT driver_id) FROM silver_gps
UNION ALL SELECT 'driver_distribution', count(DISTINCT zone) FROM latest
UNION ALL SELECT 'ride_demand_by_zone', count(DISTINCT pickup_zone) FROM silver_rides
