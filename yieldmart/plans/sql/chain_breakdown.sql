SELECT protocol_id, slug AS protocol_slug, name AS protocol_name, chain, chain_tvl FROM chain_entries
