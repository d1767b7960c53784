SELECT pool_id, protocol_slug, chain, symbol, underlying_tokens, reward_tokens, ts,
       tvl_usd, apy, apy_base, apy_reward, pool_old, valid_from, valid_to, is_current, true AS is_active
FROM versions
