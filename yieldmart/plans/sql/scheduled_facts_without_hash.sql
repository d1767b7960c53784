SELECT day, pool_old_clean, p.pool_id, protocol_slug, chain, symbol,
       p.tvl_usd, p.apy, p.apy_base, p.apy_reward, valid_from, valid_to, is_current, true AS is_active
FROM (FROM points
      UNION ALL BY NAME
      FROM latest_chart_points
      WHERE pool_id IN (SELECT pool FROM listing WHERE is_target EXCEPT SELECT pool_id FROM pool_points)) p
JOIN versions v ON p.pool_id = v.pool_id AND valid_from <= day AND day < valid_to
