WITH steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM snapshots)
    QUALIFY earlier IS NOT NULL
)
SELECT later AS snapshot_date, pool,
       CASE WHEN a.pool_id IS NULL THEN 'added' WHEN b.pool_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       list_where(
           ['protocol_slug', 'chain', 'symbol', 'underlying_tokens', 'reward_tokens',
            'tvl_usd', 'apy', 'apy_base', 'apy_reward', 'pool_old'],
           list_transform(
               [a.protocol_slug IS DISTINCT FROM b.protocol_slug, a.chain IS DISTINCT FROM b.chain,
                a.symbol IS DISTINCT FROM b.symbol, a.underlying_tokens IS DISTINCT FROM b.underlying_tokens,
                a.reward_tokens IS DISTINCT FROM b.reward_tokens, a.tvl_usd IS DISTINCT FROM b.tvl_usd,
                a.apy IS DISTINCT FROM b.apy, a.apy_base IS DISTINCT FROM b.apy_base,
                a.apy_reward IS DISTINCT FROM b.apy_reward, a.pool_old IS DISTINCT FROM b.pool_old],
               lambda differs: differs AND a.pool_id IS NOT DISTINCT FROM b.pool_id)) AS changed_columns
FROM (FROM snapshots JOIN steps ON snapshot_date = earlier) a
FULL JOIN (FROM snapshots JOIN steps ON snapshot_date = later) b USING (later, pool)
WHERE change <> 'changed' OR len(changed_columns) > 0
