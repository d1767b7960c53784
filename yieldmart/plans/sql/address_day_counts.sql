SELECT address, count(*) AS row_count, count(DISTINCT pool_id) AS pool_count,
       (sum(count(*)) OVER ())::BIGINT AS day_rows
FROM facts WHERE day = DATE '2025-06-27'
GROUP BY address
