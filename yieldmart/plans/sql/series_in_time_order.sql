SELECT * FROM pool_points ORDER BY ts NULLS FIRST, pool_id, fetched_at
