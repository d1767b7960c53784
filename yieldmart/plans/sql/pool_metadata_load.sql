SELECT DATE '2025-07-07' AS dt, pool, protocol_slug, chain, symbol,
       if(json_exists(item, '$.underlyingTokens'), underlying_tokens, []) AS underlying_tokens,
       if(json_exists(item, '$.rewardTokens'), reward_tokens, []) AS reward_tokens,
       item ->> 'ilRisk' AS il_risk,
       (item ->> 'stablecoin')::BOOLEAN AS is_stablecoin,
       item ->> 'exposure' AS exposure,
       coalesce(nullif(item ->> 'poolMeta', ''), 'main_pool') AS pool_meta
FROM pool_records
WHERE protocol_slug IN (SELECT slug FROM target_projects)
