WITH kept AS (SELECT pool_id, day, apy FROM closes WHERE apy BETWEEN -100 AND 1000)
SELECT a.pool_id, a.day, a.apy,
       a.apy - max(b.apy) FILTER (back = 1) AS apy_change_1d,
       a.apy - max(b.apy) FILTER (back = 7) AS apy_change_7d,
       a.apy - max(b.apy) FILTER (back = 30) AS apy_change_30d,
       avg(b.apy) FILTER (back < 30) AS apy_mean_30d,
       (count(*) FILTER (back < 30))::INTEGER AS days_30d
FROM (SELECT *, unnest(range(31))::INTEGER AS back FROM kept) a
JOIN kept b ON a.pool_id = b.pool_id AND b.day = a.day - back
GROUP BY a.pool_id, a.day, a.apy
