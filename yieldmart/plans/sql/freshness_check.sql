SELECT protocol_slug, dataset, max(loaded_at) AS last_loaded_at,
       (epoch_us(TIMESTAMPTZ '2025-06-30 12:00:00+00') - epoch_us(last_loaded_at)) / 3.6e9 AS age_hours,
       coalesce(age_hours < 24, false) AS is_fresh
FROM (SELECT protocol_slug, dataset FROM load_log UNION SELECT slug, unnest(['pools', 'tvl']) FROM target_projects)
LEFT JOIN (FROM load_log WHERE loaded_at <= TIMESTAMPTZ '2025-06-30 12:00:00+00') USING (protocol_slug, dataset)
GROUP BY protocol_slug, dataset
