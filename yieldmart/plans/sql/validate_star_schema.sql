WITH of_dimension AS (
    SELECT count(*) - count(pool) AS null_pool, count(*) - count(protocol_slug) AS null_protocol_slug,
           count(*) - count(chain) AS null_chain, count(*) - count(symbol) AS null_symbol,
           count(*) - count(nullif(protocol_slug, '')) AS blank_protocol_slug,
           count(*) - count(nullif(chain, '')) AS blank_chain,
           count(*) - count(DISTINCT pool) AS duplicate_key
    FROM pools
), of_facts AS (
    SELECT count(*) - count(day) AS null_day, count(*) - count(address) AS null_address,
           count(*) - count(protocol_slug) AS null_protocol_slug,
           count(*) - count(chain) AS null_chain, count(*) - count(symbol) AS null_symbol,
           count(*) - count(DISTINCT (day, address)) AS duplicate_key,
           count(*) FILTER (p.tvl_usd < 0) AS negative_tvl,
           count(*) FILTER (p.apy NOT BETWEEN -100 AND 1000) AS extreme_apy,
           count(DISTINCT pool_id) FILTER (pool IS NULL) AS orphan_pools
    FROM points p LEFT JOIN listing USING (pool_id)
), rules AS (
    SELECT 'dimension' AS dataset, * FROM (UNPIVOT of_dimension ON COLUMNS(*) INTO NAME rule VALUE violations)
    UNION ALL
    SELECT 'facts', * FROM (UNPIVOT of_facts ON COLUMNS(*) INTO NAME rule VALUE violations)
)
SELECT dataset, rule, if(regexp_matches(rule, '^(null|blank)_'), 'error', 'warning') AS severity, violations,
       bool_and(violations = 0 OR NOT regexp_matches(rule, '^(null|blank|orphan)_')) OVER () AS is_valid
FROM rules
