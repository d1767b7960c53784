SELECT b.pool_id, b.day, a.tvl_usd AS previous_tvl, b.tvl_usd, 1 - b.tvl_usd / a.tvl_usd AS drop_share
FROM closes a JOIN closes b ON a.pool_id = b.pool_id AND b.day = a.day + 1
WHERE a.tvl_usd >= 10000 AND b.tvl_usd >= 0 AND b.tvl_usd < a.tvl_usd / 2
