SELECT p.ts, pool_id, p.tvl_usd,
       p.apy AS historical_apy, p.apy_base AS historical_apy_base, p.apy_reward AS historical_apy_reward,
       protocol_slug, chain, symbol, underlying_tokens, reward_tokens, pool_old,
       l.tvl_usd AS current_tvl_usd, l.apy AS current_apy,
       l.apy_base AS current_apy_base, l.apy_reward AS current_apy_reward
FROM pool_points p LEFT JOIN listing l USING (pool_id)
