WITH cells AS (
    SELECT 'pool_points' AS dataset, * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM pool_points) ON COLUMNS(*))
    UNION ALL SELECT 'pools', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM pools) ON COLUMNS(*))
    UNION ALL SELECT 'pool_snapshots', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM pool_snapshots) ON COLUMNS(*))
    UNION ALL SELECT 'protocols', * FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM protocols) ON COLUMNS(*))
)
SELECT dataset, name AS column_name, count(*) AS row_count, count(*) FILTER (value) AS null_count,
       100 * null_count / row_count AS null_pct
FROM cells GROUP BY dataset, name
