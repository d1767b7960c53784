SELECT pool_id, ts, tvl_usd, apy, apy_base, apy_reward, fetched_at
FROM points WHERE is_well_formed
QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY ts DESC, fetched_at DESC) = 1
