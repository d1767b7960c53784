SELECT row_number() OVER (ORDER BY ts, pool_id, fetched_at) AS position, * EXCLUDE (fetched_at)
FROM pool_points WHERE ts BETWEEN '2025-03-01' AND '2025-06-01'
