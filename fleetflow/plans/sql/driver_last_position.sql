, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY "timestamp" DESC, zone DESC, lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn
  FROM silver_gps
)
SELECT driver_id, zone, lat, lon, "timestamp" FROM ranked WHERE rn = 1
