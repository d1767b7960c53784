WITH known AS (
    SELECT * FROM history_entries WHERE total_tvl_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slug, chain, day ORDER BY seconds DESC, total_tvl_usd DESC) = 1
), calendar AS (
    SELECT slug, chain, unnest(generate_series(min(day), DATE '2025-07-06', INTERVAL 1 DAY))::DATE AS day
    FROM known GROUP BY slug, chain
)
SELECT c.slug, c.chain, c.day, total_tvl_usd, (c.day - k.day)::INTEGER AS days_stale
FROM calendar c ASOF JOIN known k ON c.slug = k.slug AND c.chain = k.chain AND c.day >= k.day
