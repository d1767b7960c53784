SELECT protocol_slug, day, count(*) AS points, count(DISTINCT pool_id) AS pool_count
FROM dated_points JOIN listing l USING (pool_id)
WHERE protocol_slug IS NOT NULL AND day BETWEEN DATE '2025-06-01' AND DATE '2025-06-29'
  AND NOT EXISTS (FROM load_log g WHERE dataset = 'facts' AND g.protocol_slug = l.protocol_slug AND target_date = day)
GROUP BY ALL
