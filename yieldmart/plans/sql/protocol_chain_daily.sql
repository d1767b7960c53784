SELECT day, protocol_slug, chain, count(*) AS pool_count, sum(c.tvl_usd) AS tvl_usd,
       sum(c.apy * c.tvl_usd) FILTER (c.apy BETWEEN -100 AND 1000)
           / sum(c.tvl_usd) FILTER (c.apy BETWEEN -100 AND 1000) AS weighted_apy,
       sum(c.tvl_usd) / sum(sum(c.tvl_usd)) OVER (PARTITION BY day, chain) AS chain_share
FROM closes c JOIN listing USING (pool_id)
WHERE c.tvl_usd > 0 AND protocol_slug IS NOT NULL AND chain IS NOT NULL
GROUP BY day, protocol_slug, chain
