WITH active AS (SELECT pool_id, day, tvl_usd AS today FROM closes WHERE tvl_usd > 0)
SELECT protocol_slug, day,
       coalesce(sum(today), 0) AS tvl_usd,
       coalesce(sum(today) FILTER (yesterday IS NULL), 0) AS entered_tvl,
       coalesce(sum(yesterday) FILTER (today IS NULL), 0) AS exited_tvl,
       sum(greatest(today - yesterday, 0)) AS grown_tvl,
       sum(greatest(yesterday - today, 0)) AS shrunk_tvl
FROM (FROM active FULL JOIN (SELECT pool_id, day + 1 AS day, today AS yesterday FROM active) USING (pool_id, day))
JOIN listing USING (pool_id)
WHERE protocol_slug IS NOT NULL AND day <= DATE '2025-06-29'
GROUP BY protocol_slug, day
