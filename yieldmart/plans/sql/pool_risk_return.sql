SELECT pool_id, count(*) AS days, product(pow(1 + apy / 100, 1 / 365)) AS growth, stddev_samp(apy) AS apy_std,
       max(1 - tvl_usd / peak) AS max_drawdown
FROM (SELECT *, max(tvl_usd) OVER (PARTITION BY pool_id ORDER BY day) AS peak
      FROM closes WHERE tvl_usd > 0 AND apy > -100 AND apy <= 1000)
GROUP BY pool_id
