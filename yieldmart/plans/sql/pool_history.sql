SELECT row_number() OVER (ORDER BY p.ts NULLS LAST, pool_id, fetched_at) AS position,
       pool_id, p.ts, protocol_slug, chain, symbol, p.tvl_usd, p.apy, p.apy_base, p.apy_reward
FROM pool_points p JOIN listing USING (pool_id)
WHERE pool_old = '0x7c41e9a05bd2f8361ac4907e5d13b6f28a09c7d4'
