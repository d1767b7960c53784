SELECT protocol_slug, count(*) AS pool_count
FROM (SELECT protocol_slug, pool FROM pools UNION SELECT protocol_slug, pool FROM pool_snapshots)
WHERE regexp_matches(protocol_slug, 'tidewick|marlowix|veldrith')
GROUP BY protocol_slug
