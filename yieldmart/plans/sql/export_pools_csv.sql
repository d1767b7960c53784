SELECT pool, l.protocol_slug, l.chain, l.symbol,
       CASE WHEN underlying_tokens IS NOT NULL THEN to_json(underlying_tokens)::VARCHAR END AS underlying_tokens_json,
       CASE WHEN reward_tokens IS NOT NULL THEN to_json(reward_tokens)::VARCHAR END AS reward_tokens_json,
       strftime(try_strptime(regexp_replace(l.ts, '\.\d{1,9}Z$', 'Z'), '%Y-%m-%dT%H:%M:%SZ'),
                '%Y-%m-%dT%H:%M:%SZ') AS ts,
       tvl_usd, apy, apy_base, apy_reward, pool_old, pool_old_clean
FROM (SELECT pool FROM pools) JOIN listing l USING (pool)
