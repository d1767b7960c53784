SELECT pool_id, day, apy, rate_date, rate, apy - rate AS spread
FROM closes ASOF LEFT JOIN (FROM base_rates WHERE rate IS NOT NULL) ON day >= rate_date
WHERE apy IS NOT NULL
