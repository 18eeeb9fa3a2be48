-- Decoded and silver views of the recorded topics, for DuckDB over tables
-- gps_feed, ride_feed, match_feed and zones. Queries continue this WITH list.
WITH
gps_text AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_ts, "value" AS payload,
         CASE WHEN json_valid(decode("value")) THEN decode("value") END AS js
  FROM gps_feed
),
gps_obj AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS jo FROM gps_text),
gps AS (
  SELECT topic, "partition", "offset", record_ts, payload, jo IS NULL AS malformed,
    CASE WHEN json_type(jo, '$.driver_id') = 'VARCHAR' THEN json_extract_string(jo, '$.driver_id') END AS driver_id,
    CASE WHEN json_type(jo, '$.zone') = 'VARCHAR' THEN json_extract_string(jo, '$.zone') END AS zone,
    CASE WHEN json_type(jo, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(jo, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN json_type(jo, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(jo, '$.lon') AS DOUBLE) END AS lon,
    CASE WHEN json_type(jo, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(jo, '$.timestamp') AS BIGINT) END AS ts
  FROM gps_obj
),
ride_text AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_ts, "value" AS payload,
         CASE WHEN json_valid(decode("value")) THEN decode("value") END AS js
  FROM ride_feed
),
ride_obj AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS jo FROM ride_text),
rides AS (
  SELECT topic, "partition", "offset", record_ts, payload, jo IS NULL AS malformed,
    CASE WHEN json_type(jo, '$.ride_id') = 'VARCHAR' THEN json_extract_string(jo, '$.ride_id') END AS ride_id,
    CASE WHEN json_type(jo, '$.pickup_zone') = 'VARCHAR' THEN json_extract_string(jo, '$.pickup_zone') END AS pickup_zone,
    CASE WHEN json_type(jo, '$.dropoff_zone') = 'VARCHAR' THEN json_extract_string(jo, '$.dropoff_zone') END AS dropoff_zone,
    CASE WHEN json_type(jo, '$.status') = 'VARCHAR' THEN json_extract_string(jo, '$.status') END AS status,
    CASE WHEN json_type(jo, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(jo, '$.timestamp') AS BIGINT) END AS ts
  FROM ride_obj
),
gps_clean AS (
  SELECT topic, "partition", "offset", malformed,
    NULLIF(regexp_replace(driver_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS driver_id,
    NULLIF(lower(regexp_replace(zone, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS zone,
    lat, lon, ts
  FROM gps
),
gps_checked AS (
  SELECT *, CASE
      WHEN malformed THEN 'malformed'
      WHEN driver_id IS NULL THEN 'missing_id'
      WHEN zone IS NULL THEN 'missing_zone'
      WHEN ts IS NULL OR ts < 0 OR ts > 253402300799 THEN 'bad_timestamp'
      WHEN (lat IS NOT NULL AND (lat < -90 OR lat > 90)) OR (lon IS NOT NULL AND (lon < -180 OR lon > 180)) THEN 'off_globe'
    END AS reason
  FROM gps_clean
),
ride_clean AS (
  SELECT topic, "partition", "offset", malformed,
    NULLIF(regexp_replace(ride_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS ride_id,
    NULLIF(lower(regexp_replace(pickup_zone, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS pickup_zone,
    NULLIF(lower(regexp_replace(dropoff_zone, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS dropoff_zone,
    NULLIF(lower(regexp_replace(status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') AS status,
    ts
  FROM rides
),
ride_checked AS (
  SELECT *, CASE
      WHEN malformed THEN 'malformed'
      WHEN ride_id IS NULL THEN 'missing_id'
      WHEN pickup_zone IS NULL THEN 'missing_zone'
      WHEN ts IS NULL OR ts < 0 OR ts > 253402300799 THEN 'bad_timestamp'
      WHEN status IS NULL OR status NOT IN ('requested', 'accepted', 'completed') THEN 'unknown_status'
    END AS reason
  FROM ride_clean
),
silver_gps_all AS (
  SELECT driver_id, zone, lat, lon, ts AS "timestamp",
         make_timestamp(ts * 1000000) AS event_time, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS event_date
  FROM gps_checked WHERE reason IS NULL
),
silver_rides_all AS (
  SELECT ride_id, pickup_zone, dropoff_zone, status, ts AS "timestamp",
         make_timestamp(ts * 1000000) AS event_time, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS event_date
  FROM ride_checked WHERE reason IS NULL
),
silver_gps AS (SELECT DISTINCT * FROM silver_gps_all),
silver_rides AS (SELECT DISTINCT * FROM silver_rides_all),
supply AS (SELECT zone, count(driver_id) AS active_drivers FROM gps GROUP BY zone),
demand AS (SELECT pickup_zone AS zone, count(ride_id) AS ride_requests FROM rides WHERE status = 'requested' GROUP BY pickup_zone),
balance AS (
  SELECT d.zone, d.ride_requests, s.active_drivers FROM demand d LEFT JOIN supply s ON d.zone = s.zone
)
,
dem_daily AS (SELECT ("timestamp" // 86400) * 86400 AS w, pickup_zone AS zone, count(*) AS ride_requests FROM silver_rides WHERE status = 'requested' GROUP BY 1, 2),
sup_daily AS (SELECT ("timestamp" // 86400) * 86400 AS w, zone, count(*) AS active_drivers FROM silver_gps GROUP BY 1, 2),
flags_daily AS (
  SELECT make_timestamp(d.w * 1000000) AS window_start, d.zone, d.ride_requests, s.active_drivers,
         coalesce(d.ride_requests > 2 * s.active_drivers, false) AS is_surge
  FROM dem_daily d LEFT JOIN sup_daily s ON d.w = s.w AND d.zone = s.zone
),
trends_daily AS (
  SELECT window_start, zone, ride_requests, active_drivers, is_surge,
         CASE WHEN is_surge THEN CAST(printf('%.1f', ride_requests / greatest(active_drivers, 1)::DOUBLE) AS DOUBLE) END AS multiplier
  FROM flags_daily
)
,
dem_hourly AS (SELECT ("timestamp" // 3600) * 3600 AS w, pickup_zone AS zone, count(*) AS ride_requests FROM silver_rides WHERE status = 'requested' GROUP BY 1, 2),
sup_hourly AS (SELECT ("timestamp" // 3600) * 3600 AS w, zone, count(*) AS active_drivers FROM silver_gps GROUP BY 1, 2),
flags_hourly AS (
  SELECT make_timestamp(d.w * 1000000) AS window_start, d.zone, d.ride_requests, s.active_drivers,
         coalesce(d.ride_requests > 2 * s.active_drivers, false) AS is_surge
  FROM dem_hourly d LEFT JOIN sup_hourly s ON d.w = s.w AND d.zone = s.zone
),
trends_hourly AS (
  SELECT window_start, zone, ride_requests, active_drivers, is_surge,
         CASE WHEN is_surge THEN CAST(printf('%.1f', ride_requests / greatest(active_drivers, 1)::DOUBLE) AS DOUBLE) END AS multiplier
  FROM flags_hourly
)
,
matched AS (
  SELECT CAST(floor(epoch("timestamp")) AS BIGINT) AS start_ts,
    NULLIF(regexp_replace(CASE WHEN json_type(js, '$.ride_id') = 'VARCHAR' THEN json_extract_string(js, '$.ride_id') END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS ride_id,
    NULLIF(regexp_replace(CASE WHEN json_type(js, '$.driver_id') = 'VARCHAR' THEN json_extract_string(js, '$.driver_id') END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS driver_id
  FROM (SELECT "timestamp", CASE WHEN json_valid(decode("value")) THEN decode("value") END AS js FROM match_feed)
  WHERE json_type(js) = 'OBJECT'
),
last_match AS (
  SELECT ride_id, driver_id, start_ts,
         row_number() OVER (PARTITION BY ride_id ORDER BY start_ts DESC, driver_id DESC) AS n
  FROM matched WHERE ride_id IS NOT NULL AND driver_id IS NOT NULL
),
driven AS (
  SELECT m.ride_id, m.driver_id, m.start_ts, min(s."timestamp") AS end_ts
  FROM last_match m JOIN silver_rides s ON s.ride_id = m.ride_id AND s.status = 'completed'
       AND s."timestamp" > m.start_ts AND s."timestamp" <= m.start_ts + 14400
  WHERE m.n = 1 GROUP BY ALL
)
