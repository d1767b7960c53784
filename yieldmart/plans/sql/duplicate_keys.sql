SELECT 'pools' AS dataset, pool AS pool_id, NULL::DATE AS day, count(*) AS row_count, count(DISTINCT p) AS distinct_rows
FROM pools p GROUP BY pool HAVING count(*) > 1
UNION ALL
SELECT 'pool_snapshots', pool, snapshot_date, count(*), count(DISTINCT s)
FROM pool_snapshots s GROUP BY pool, snapshot_date HAVING count(*) > 1
UNION ALL
SELECT 'pool_points', pool_id, day, count(*), count(DISTINCT (ts, tvl_usd, apy, apy_base, apy_reward))
FROM dated_points GROUP BY pool_id, day HAVING count(*) > 1
