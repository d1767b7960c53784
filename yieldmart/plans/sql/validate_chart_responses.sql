WITH counts AS (
    SELECT response_id, r.pool_id, failure, count(position) AS points,
           count(position) FILTER (day IS NULL OR NOT regexp_full_match(
               ts, '.{10}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?')) AS bad_timestamps,
           count(position) FILTER (least(tvl_usd, apy, apy_base, apy_reward) < 0) AS negative_points
    FROM responses r LEFT JOIN chart_points USING (response_id)
    WHERE kind = 'chart'
    GROUP BY ALL
)
SELECT response_id, pool_id, coalesce(failure, if(bad_timestamps + negative_points > 0, 'bad_points', 'ok')) AS verdict,
       points, bad_timestamps, negative_points
FROM counts
