SELECT pool, pool_old_clean,
       CASE WHEN pool_old IS NULL THEN 'missing' WHEN has_bad_id THEN 'bad' ELSE 'ok' END AS status,
       address, (length(address) // 2 - 1)::INTEGER AS address_bytes,
       nullif(count(address) OVER (PARTITION BY address), 0) AS sharing_pools
FROM listing
