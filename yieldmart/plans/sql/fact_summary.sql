SELECT count(*) AS total_records, count(DISTINCT pool_id) AS unique_pools, min(day) AS first_day, max(day) AS last_day,
       coalesce(sum(tvl_usd), 0) AS tvl_usd_sum,
       avg(apy) AS apy_mean, avg(apy_base) AS apy_base_mean, avg(apy_reward) AS apy_reward_mean
FROM facts
