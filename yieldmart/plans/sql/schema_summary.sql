WITH of_points AS (
    SELECT count(*) AS "* rows", 7 AS "* columns",
           count(DISTINCT [COLUMNS('^(pool_id|ts|fetched_at)$')]) AS "\1 unique",
           coalesce(sum(COLUMNS('^(tvl_usd|apy.*)$')), 0) AS "\1 sum", avg(COLUMNS('^(tvl_usd|apy.*)$')) AS "\1 mean"
    FROM pool_points
), of_pools AS (
    SELECT count(*) AS "* rows", 12 AS "* columns",
           count(DISTINCT [COLUMNS('^(pool.*|protocol_slug|chain|symbol|ts)$')]) AS "\1 unique",
           avg(len(COLUMNS('^(.*_tokens)$'))) AS "\1 avg_count", max(len(COLUMNS('^(.*_tokens)$'))) AS "\1 max_count",
           coalesce(sum(COLUMNS('^(tvl_usd|apy.*)$')), 0) AS "\1 sum", avg(COLUMNS('^(tvl_usd|apy.*)$')) AS "\1 mean"
    FROM pools
)
SELECT dataset, split_part(label, ' ', 1) AS column_name, split_part(label, ' ', 2) AS stat, value
FROM (SELECT 'pool_points' AS dataset, * FROM of_points UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
      UNION ALL
      SELECT 'pools', * FROM of_pools UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*))))
