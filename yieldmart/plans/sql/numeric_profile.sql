SELECT dataset, column_name, count(*) AS value_count, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std
FROM (SELECT 'pool_points' AS dataset, tvl_usd, apy, apy_base, apy_reward FROM pool_points
      UNION ALL
      SELECT 'pools', tvl_usd, apy, apy_base, apy_reward FROM pools)
UNPIVOT (value FOR column_name IN (tvl_usd, apy, apy_base, apy_reward))
GROUP BY dataset, column_name
