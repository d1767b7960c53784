SELECT * EXCLUDE (fetched_at), false AS is_new FROM pool_points
UNION ALL
SELECT pool_id, ts, tvl_usd, apy, apy_base, apy_reward, true
FROM latest_chart_points
WHERE pool_id IN (SELECT pool FROM listing WHERE is_target EXCEPT SELECT pool_id FROM pool_points)
