WITH active AS (SELECT DISTINCT pool_id, date_trunc('month', day)::DATE AS month FROM dated_points WHERE tvl_usd > 0),
cohorts AS (
    SELECT pool_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_pools
    FROM active GROUP BY pool_id
)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS age_months, count(*) AS active_pools, cohort_pools,
       count(*) / cohort_pools AS retention
FROM active JOIN cohorts USING (pool_id)
GROUP BY cohort, month, cohort_pools
