SELECT pool_id, p.ts, protocol_slug, chain, p.tvl_usd,
       max(p.tvl_usd) OVER (PARTITION BY pool_id) AS peak_tvl, p.tvl_usd / peak_tvl AS share_of_peak
FROM pool_points p JOIN listing USING (pool_id)
QUALIFY p.tvl_usd >= 10000
