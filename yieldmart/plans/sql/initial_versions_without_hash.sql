SELECT pool_id, protocol_slug, chain, symbol,
       coalesce(underlying_tokens, []) AS underlying_tokens, coalesce(reward_tokens, []) AS reward_tokens,
       ts, tvl_usd, apy, apy_base, apy_reward, pool_old,
       DATE '2022-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current, true AS is_active
FROM listing WHERE is_target
