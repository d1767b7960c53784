SELECT pool_id, ts, tvl_usd, apy, apy_base, apy_reward FROM latest_chart_points
