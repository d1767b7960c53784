WITH held AS (
    SELECT chain, token, count(*) AS pools, count(DISTINCT protocol_slug) AS protocols, sum(greatest(share, 0)) AS tvl
    FROM (SELECT *, tvl_usd / count(*) OVER (PARTITION BY pool) AS share FROM holdings)
    GROUP BY chain, token
), paid AS (
    SELECT chain, lower(item) AS token, count(DISTINCT pool) AS reward_pools
    FROM listing, unnest(reward_tokens) AS tokens (item)
    WHERE chain IS NOT NULL AND item IS NOT NULL
    GROUP BY 1, 2
)
SELECT chain, token, coalesce(pools, 0) AS pool_count, coalesce(reward_pools, 0) AS reward_pool_count,
       coalesce(protocols, 0) AS protocol_count, coalesce(tvl, 0) AS tvl_usd
FROM held FULL JOIN paid USING (chain, token)
