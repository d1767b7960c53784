SELECT day, count(*) AS fact_rows,
       count(*) - count(address) AS null_addresses,
       count(*) - count(tvl_usd) AS null_tvls,
       count(*) - count(DISTINCT (pool_id, tvl_usd, apy, apy_base, apy_reward)) AS duplicate_rows,
       count(*) - count(DISTINCT pool_id) AS duplicate_keys,
       CASE WHEN fact_rows < 100 THEN 'low' WHEN fact_rows > 10000 THEN 'high' END AS size_warning,
       null_addresses + null_tvls + duplicate_rows = 0 AS accepted
FROM facts GROUP BY day
