WITH stored AS (
    SELECT pool_id, ts, arg_max([tvl_usd, apy, apy_base, apy_reward], fetched_at) AS kept
    FROM pool_points WHERE ts IS NOT NULL GROUP BY ALL
), incoming AS (
    SELECT pool_id, ts, arg_max([tvl_usd, apy, apy_base, apy_reward], position) AS fetched
    FROM latest_chart_points WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT pool_id, ts, merged[1] AS tvl_usd, merged[2] AS apy, merged[3] AS apy_base, merged[4] AS apy_reward,
       CASE WHEN kept IS NULL THEN 'inserted' WHEN fetched IS NULL THEN 'kept'
            WHEN kept IS NOT DISTINCT FROM fetched THEN 'unchanged' ELSE 'updated' END AS action
FROM (SELECT *, coalesce(fetched, kept) AS merged FROM stored FULL JOIN incoming USING (pool_id, ts))
