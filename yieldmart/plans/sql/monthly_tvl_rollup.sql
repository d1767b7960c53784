WITH month_ends AS (
    SELECT date_trunc('month', day)::DATE AS month, protocol_slug, chain, p.tvl_usd AS value
    FROM dated_points p JOIN listing USING (pool_id)
    WHERE p.tvl_usd > 0 AND protocol_slug IS NOT NULL AND chain IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pool_id, month ORDER BY p.ts DESC, fetched_at DESC) = 1
)
SELECT month,
       CASE WHEN protocol_slug IS NULL AND chain IS NULL THEN 'total' WHEN protocol_slug IS NULL THEN 'chain'
            WHEN chain IS NULL THEN 'protocol' ELSE 'protocol_chain' END AS level,
       protocol_slug, chain, count(*) AS pool_count, sum(value) AS tvl_usd
FROM month_ends GROUP BY month, CUBE (protocol_slug, chain)
