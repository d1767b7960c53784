SELECT CASE WHEN is_well_formed AND ends_with(p.ts, 'Z') THEN left(p.ts, 19) || 'Z' END AS ts, pool_id,
       try_cast(trunc(tvl_usd * 1e6) AS BIGINT) AS tvl_usd_scaled,
       try_cast(trunc(apy * 1e6) AS BIGINT) AS apy_scaled,
       try_cast(trunc(apy_base * 1e6) AS BIGINT) AS apy_base_scaled,
       try_cast(trunc(apy_reward * 1e6) AS BIGINT) AS apy_reward_scaled,
       tvl_usd, apy, apy_base, apy_reward
FROM points p
