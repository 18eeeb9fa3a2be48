, lags AS (
  SELECT topic, record_ts, (epoch_us(record_ts) - ts * 1000000) / 1e6 AS lag_s FROM gps WHERE ts BETWEEN 0 AND 253402300799
  UNION ALL
  SELECT topic, record_ts, (epoch_us(record_ts) - ts * 1000000) / 1e6 AS lag_s FROM rides WHERE ts BETWEEN 0 AND 253402300799
)
SELECT topic, make_timestamp((epoch_us(record_ts) // 3600000000) * 3600000000) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE lag_s > 60) AS late_records, count(*) FILTER (WHERE lag_s < 0) AS ahead_records,
       max(lag_s) AS max_lag_s, avg(lag_s) AS mean_lag_s
FROM lags GROUP BY 1, 2
