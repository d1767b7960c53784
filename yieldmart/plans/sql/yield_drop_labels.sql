SELECT a.pool_id, a.day, b.apy < 0.8::DOUBLE * a.apy AS dropped
FROM closes a LEFT JOIN closes b ON a.pool_id = b.pool_id AND b.day = a.day + 28
WHERE a.apy > 0 AND a.apy <= 1000 AND a.day BETWEEN DATE '2025-05-19' AND DATE '2025-06-01'
