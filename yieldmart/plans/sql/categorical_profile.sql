WITH cells AS (
    SELECT 'pool_points' AS dataset, column_name, value
    FROM pool_points UNPIVOT INCLUDE NULLS (value FOR column_name IN (pool_id, ts))
    UNION
    SELECT 'pools', column_name, value
    FROM pools UNPIVOT INCLUDE NULLS (value FOR column_name IN (pool, protocol_slug, chain, symbol, ts, pool_old))
    UNION
    SELECT 'protocols', column_name, value
    FROM protocols
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (protocol_id, name, address, symbol, category, slug, chain_tvls))
)
SELECT dataset, column_name, count(value) AS distinct_values,
       CASE WHEN count(value) <= 10
            THEN coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) END AS value_list
FROM cells GROUP BY dataset, column_name
