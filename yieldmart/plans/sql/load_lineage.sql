WITH sizes AS (SELECT response_id, count(*) AS all_points, count(day) AS dated FROM chart_points GROUP BY 1),
traced AS (
    SELECT r.response_id, r.pool_id, n.response_id AS listing_response_id,
           CASE WHEN failure IS NOT NULL THEN 'failed'
                WHEN r.response_id NOT IN (FROM latest_charts) THEN 'superseded'
                WHEN n.pool IS NULL THEN 'unlisted'
                WHEN NOT is_target THEN 'not_target'
                WHEN has_bad_id THEN 'bad_id' ELSE 'loaded' END AS outcome
    FROM responses r LEFT JOIN newest_records n USING (pool_id)
    WHERE kind = 'chart'
)
SELECT traced.*, coalesce(all_points, 0) AS points, if(outcome = 'loaded', coalesce(dated, 0), 0) AS facts
FROM traced LEFT JOIN sizes USING (response_id)
