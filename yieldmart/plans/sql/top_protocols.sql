SELECT (row_number() OVER (ORDER BY tvl DESC, protocol_id))::INTEGER AS position, protocol_id, slug, name, tvl
FROM protocols WHERE tvl IS NOT NULL
QUALIFY position <= 10
