WITH centres AS (SELECT pool_id, median(apy) AS median_apy FROM closes GROUP BY pool_id HAVING count(apy) >= 30),
spreads AS (
    SELECT pool_id, median_apy, median(abs(apy - median_apy)) AS mad
    FROM closes JOIN centres USING (pool_id) GROUP BY 1, 2
)
SELECT pool_id, day, apy, median_apy, mad, (apy - median_apy) / (1.4826 * mad) AS score
FROM closes JOIN spreads USING (pool_id)
WHERE mad > 0 AND abs(score) > 3.5
