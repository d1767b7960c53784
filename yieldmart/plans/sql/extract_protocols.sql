SELECT * REPLACE (CASE WHEN len(chains) > 0 THEN to_json(chains)::VARCHAR END AS chains,
                  coalesce(nullif(chain_tvls, ''), '{}') AS chain_tvls)
FROM protocols
