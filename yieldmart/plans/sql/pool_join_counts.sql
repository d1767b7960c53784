SELECT pool_id, count(pool) = 0 AS is_orphan, count(*) AS points, min(day) AS first_day, max(day) AS last_day
FROM points LEFT JOIN listing USING (pool_id)
GROUP BY pool_id
