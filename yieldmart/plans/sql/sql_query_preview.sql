SELECT (row_number() OVER (ORDER BY count(*) DESC, protocol_slug NULLS LAST, chain NULLS LAST))::INTEGER AS position,
       protocol_slug, chain, count(*) AS points, count(DISTINCT pool_id) AS pool_count, max(p.tvl_usd) AS max_tvl_usd
FROM dated_points p JOIN listing USING (pool_id)
WHERE day = DATE '2025-06-28'
GROUP BY protocol_slug, chain
QUALIFY position <= 20
