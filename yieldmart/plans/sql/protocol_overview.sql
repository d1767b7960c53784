SELECT chain, sum(chain_tvl) AS total_tvl, count(DISTINCT slug) AS protocol_count
FROM chain_entries SEMI JOIN target_projects USING (slug)
GROUP BY chain
