SELECT day, address, pool_id, protocol_slug, chain, symbol, p.tvl_usd, p.apy, p.apy_base, p.apy_reward
FROM dated_points p JOIN snapshots USING (pool_id)
WHERE is_target AND NOT has_bad_id AND snapshot_date = (SELECT max(snapshot_date) FROM pool_snapshots)
