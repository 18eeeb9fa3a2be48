, peaks AS (
  SELECT CAST(window_start AS DATE) AS event_date, zone, max(multiplier) AS peak_multiplier
  FROM trends_hourly WHERE is_surge GROUP BY 1, 2
),
ranked AS (
  SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY peak_multiplier DESC, zone ASC) AS INTEGER) AS rank,
         zone, peak_multiplier FROM peaks
)
SELECT * FROM ranked WHERE rank <= 3
