WITH daily AS (
    SELECT words[1] AS protocol_slug, coalesce(words[2], 'unknown') AS protocol_version,
           chain, day, coalesce(total_tvl_usd, 0) AS total_tvl_usd
    FROM (SELECT *, regexp_extract_all(lower(name), '[^\s\v]+') AS words FROM history_entries)
    WHERE len(words) > 0
)
SELECT 'daily' AS grain, * FROM daily
UNION ALL SELECT 'weekly', * FROM daily WHERE isodow(day) = 1
UNION ALL SELECT 'monthly', * FROM daily WHERE dayofmonth(day) = 1
