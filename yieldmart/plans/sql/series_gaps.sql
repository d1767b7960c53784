WITH calendar AS (
    SELECT pool_id, unnest(generate_series(min(day), DATE '2025-06-29', INTERVAL 1 DAY))::DATE AS day
    FROM dated_points GROUP BY pool_id
), missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY pool_id ORDER BY day))::INTEGER AS run
    FROM calendar ANTI JOIN dated_points USING (pool_id, day)
)
SELECT pool_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missing_days,
       max(day) = DATE '2025-06-29' AS is_open
FROM missing GROUP BY pool_id, run
