WITH cells AS (
    SELECT item, unnest(['tvlUsd', 'apy', 'apyBase', 'apyReward']) AS field, unnest(measures) AS number
    FROM response_items WHERE kind = 'listing'
), typed AS (
    SELECT field, number, coalesce(json_type(item, '$.' || field), 'ABSENT') AS kind FROM cells
)
SELECT field,
       CASE WHEN kind IN ('ABSENT', 'NULL', 'ARRAY') THEN lower(kind) WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE 'other' END AS json_type,
       count(*) AS records,
       count(*) FILTER (number IS NULL AND kind NOT IN ('ABSENT', 'NULL')) AS lost
FROM typed GROUP BY 1, 2
