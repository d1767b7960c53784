SELECT count(*) AS points, count(pool) AS matched_points, count(*) - count(pool) AS orphan_points,
       100 * count(pool) / nullif(count(*), 0) AS match_pct,
       count(DISTINCT pool) AS pools_in_both,
       count(DISTINCT pool_id) - count(DISTINCT pool) AS pools_only_in_series,
       (SELECT count(*) FROM listing) - count(DISTINCT pool) AS pools_only_in_listing
FROM pool_points LEFT JOIN listing USING (pool_id)
