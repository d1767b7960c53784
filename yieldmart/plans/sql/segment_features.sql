SELECT pool_id, avg(log10(tvl_usd)) AS log_tvl, avg(ln(1 + apy)) AS yield_level, stddev_pop(ln(1 + apy)) AS yield_spread
FROM closes WHERE tvl_usd > 0 AND apy BETWEEN 0 AND 1000
GROUP BY pool_id HAVING count(*) >= 30
