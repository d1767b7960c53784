SELECT protocol_slug, date_trunc('month', day)::DATE AS month, list(p.apy ORDER BY p.apy) AS apys
FROM dated_points p JOIN listing USING (pool_id)
WHERE p.apy IS NOT NULL AND protocol_slug IS NOT NULL
GROUP BY 1, 2
