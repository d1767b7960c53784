SELECT row_number() OVER (ORDER BY tvl_usd DESC NULLS FIRST, pool) AS position,
       pool, protocol_slug, chain, symbol, tvl_usd
FROM listing
