SELECT pool_id, min(day) AS start_day, max(day) AS end_day, count(*)::INTEGER AS days,
       avg(apy_reward) AS mean_apy_reward,
       first(tvl_usd ORDER BY day) AS start_tvl, last(tvl_usd ORDER BY day) AS end_tvl
FROM (SELECT *, day - (row_number() OVER (PARTITION BY pool_id ORDER BY day))::INTEGER AS run
      FROM closes WHERE apy_reward > 0)
GROUP BY pool_id, run
