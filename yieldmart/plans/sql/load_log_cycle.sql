WITH runs AS (
    SELECT DATE '2025-07-04' + run::INT AS day, TIMESTAMPTZ '2025-07-07 08:00:00+00' + to_hours(run) AS loaded_at
    FROM range(3) AS numbers (run)
),
appended_days AS (
    SELECT day FROM fetched_facts fact
    GROUP BY day
    HAVING count(address) = count(*) AND count(tvl_usd) = count(*) AND count(DISTINCT fact) = count(*)
    EXCEPT
    SELECT target_date FROM load_log WHERE dataset = 'facts' AND protocol_slug IN (SELECT slug FROM target_projects)
),
loaded AS (
    SELECT 'pools' AS dataset, protocol_slug, DATE '2025-07-04' AS day
    FROM pool_records WHERE protocol_slug IN (SELECT slug FROM target_projects)
    UNION ALL
    SELECT 'tvl', protocol_slug, DATE '2025-07-04'
    FROM latest_chart_points JOIN newest_records USING (pool_id) WHERE is_target
    UNION ALL
    SELECT 'facts', protocol_slug, day FROM fetched_facts SEMI JOIN appended_days USING (day)
)
SELECT protocol_slug, dataset, count(*) AS loads, coalesce(sum(row_count), 0)::BIGINT AS logged_rows,
       max(target_date) AS last_target_date, max(loaded_at) AS last_loaded_at,
       last_loaded_at > TIMESTAMPTZ '2025-07-06 12:00:00+00' AS is_fresh
FROM (SELECT dataset, protocol_slug, target_date, loaded_at, row_count FROM load_log
      UNION ALL
      SELECT dataset, protocol_slug, day, loaded_at, count(*) FROM loaded JOIN runs USING (day) GROUP BY ALL)
WHERE loaded_at <= TIMESTAMPTZ '2025-07-07 12:00:00+00'
GROUP BY protocol_slug, dataset
