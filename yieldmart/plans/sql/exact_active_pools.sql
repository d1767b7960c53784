WITH reports AS (
    SELECT DISTINCT chain, day, pool_id FROM dated_points JOIN listing USING (pool_id) WHERE chain IS NOT NULL
)
SELECT DISTINCT chain, day,
       count(DISTINCT pool_id) OVER (PARTITION BY chain ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING) AS active_pools
FROM reports
