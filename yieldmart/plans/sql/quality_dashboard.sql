SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, protocol_slug,
       count(*) AS points, count(DISTINCT pool_id) AS pool_count, count(*) - count(pool) AS orphan_points,
       count(*) FILTER (NOT is_well_formed) AS bad_timestamps,
       count(*) - count(p.tvl_usd) AS null_tvls,
       count(*) FILTER (p.tvl_usd < 0) AS negative_tvls,
       count(*) FILTER (p.apy NOT BETWEEN -100 AND 1000) AS extreme_apys,
       count(*) - count(DISTINCT p) AS duplicate_rows
FROM points p LEFT JOIN listing USING (pool_id)
GROUP BY 1, 2
