SELECT pool_id, p.ts, p.tvl_usd, p.apy, p.apy_base, p.apy_reward, pool_old,
       if(has_bad_id, 'bad_id', 'undated') AS reason
FROM points p JOIN listing USING (pool_id)
WHERE is_target AND (has_bad_id OR day IS NULL)
