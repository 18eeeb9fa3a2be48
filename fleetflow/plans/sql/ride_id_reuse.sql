SELECT ride_id, count(*) AS requests, count(DISTINCT ts) AS distinct_times, min(ts) AS first_ts, max(ts) AS last_ts
FROM rides WHERE status = 'requested' AND ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) >= 2
