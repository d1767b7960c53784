WITH of_pools AS (
    SELECT protocol_slug AS slug, lower(trim(chain, ' ')) AS chain, count(*) AS pool_count, sum(tvl_usd) AS pool_tvl
    FROM listing WHERE tvl_usd > 0 GROUP BY 1, 2
), reported AS (
    SELECT slug, lower(trim(chain, ' ')) AS chain, sum(chain_tvl) AS reported_tvl FROM chain_entries GROUP BY 1, 2
)
SELECT slug, chain, coalesce(pool_count, 0) AS pool_count, pool_tvl, reported_tvl, pool_tvl / reported_tvl AS ratio
FROM of_pools FULL JOIN reported USING (slug, chain)
WHERE slug IS NOT NULL AND chain IS NOT NULL
