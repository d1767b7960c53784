SELECT protocol_id, coalesce(chains, []) AS chains,
       list_where(['missing_name', 'missing_address', 'missing_symbol', 'missing_slug', 'negative_tvl'],
                  [name IS NULL, address IS NULL, symbol IS NULL, slug IS NULL, coalesce(tvl, 0) < 0]) AS failed_rules,
       len(failed_rules) = 0 AS is_valid
FROM protocols
