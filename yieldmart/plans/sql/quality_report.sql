WITH of_points AS (
    SELECT count(*) AS "rows", count(DISTINCT pool_id) AS unique_pools,
           count(*) - count(DISTINCT (pool_id, p.ts, p.tvl_usd, p.apy, p.apy_base, p.apy_reward)) AS duplicate_rows,
           count(*) FILTER (p.tvl_usd < 0) AS negative_tvl,
           count(*) FILTER (p.apy NOT BETWEEN -100 AND 1000) AS extreme_apy,
           count(*) - count(nullif(p.ts, '')) AS invalid_timestamps,
           count(*) - count(pool) AS orphan_rows,
           100 * count(pool) / nullif(count(*), 0) AS join_success_pct
    FROM pool_points p LEFT JOIN listing USING (pool_id)
), of_pools AS (
    SELECT count(*) AS "rows", count(DISTINCT pool) AS unique_pools, count(*) - count(DISTINCT p) AS duplicate_rows,
           (SELECT count(*) FROM (SELECT pool FROM pools GROUP BY pool HAVING count(*) > 1)) AS duplicate_pools
    FROM pools p
)
SELECT 'pool_points' AS dataset, * FROM of_points UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'pools', * FROM of_pools UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
