SELECT slug,
       CASE WHEN slug NOT IN (SELECT slug FROM target_projects) THEN 'unexpected'
            WHEN EXISTS (FROM protocols p WHERE p.slug = s.slug) THEN 'found' ELSE 'missing' END AS status,
       (SELECT count(*) FROM protocols p WHERE p.slug = s.slug) AS protocol_rows,
       (SELECT count(DISTINCT pool) FROM pools WHERE protocol_slug = s.slug) AS pool_count
FROM (SELECT slug FROM target_projects UNION SELECT protocol_slug FROM pools) s
WHERE slug IS NOT NULL
