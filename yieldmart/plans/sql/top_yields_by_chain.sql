SELECT day, chain,
       (row_number() OVER (PARTITION BY day, chain ORDER BY c.apy DESC, c.tvl_usd DESC, pool_id))::INTEGER AS position,
       pool_id, protocol_slug, symbol, c.apy, c.tvl_usd
FROM closes c JOIN listing USING (pool_id)
WHERE c.tvl_usd >= 100000 AND c.apy BETWEEN -100 AND 1000 AND chain IS NOT NULL
QUALIFY position <= 5
