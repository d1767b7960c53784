SELECT pool_id, day, ts, tvl_usd, apy, apy_base, apy_reward, points FROM closes
