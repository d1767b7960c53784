SELECT count(*) AS total_pools,
       count(DISTINCT [protocol_slug]) AS protocol_slug_unique, count(DISTINCT [chain]) AS chain_unique,
       count(DISTINCT [symbol]) AS symbol_unique, count(DISTINCT [ts]) AS ts_unique,
       count(DISTINCT [pool_old]) AS pool_old_unique,
       avg(len(underlying_tokens)) AS underlying_tokens_avg_count, avg(len(reward_tokens)) AS reward_tokens_avg_count,
       coalesce(sum(tvl_usd), 0) AS tvl_usd_sum,
       avg(apy) AS apy_mean, avg(apy_base) AS apy_base_mean, avg(apy_reward) AS apy_reward_mean
FROM listing WHERE is_target
