SELECT pool_id, day,
       first(tvl_usd ORDER BY ts, fetched_at) AS open_tvl, max(tvl_usd) AS high_tvl, min(tvl_usd) AS low_tvl,
       last(tvl_usd ORDER BY ts, fetched_at) AS close_tvl, count(DISTINCT (ts, fetched_at)) AS points
FROM dated_points
WHERE tvl_usd IS NOT NULL AND make_timestamp(epoch_us(fetched_at))::DATE - day <= 3
GROUP BY pool_id, day
