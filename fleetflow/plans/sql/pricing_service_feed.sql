, fares AS (
  SELECT zone, CAST(printf('%.1f', ride_requests / greatest(active_drivers, 1)::DOUBLE) AS DOUBLE) AS multiplier
  FROM balance WHERE zone IS NOT NULL AND ride_requests > 2 * active_drivers
)
SELECT zone, multiplier, 'Surge in ' || zone || ' → ' || CAST(multiplier AS VARCHAR) || 'x fares' AS message FROM fares
