SELECT * FROM fetched_facts
WHERE day IN (
    SELECT day FROM fetched_facts fact
    WHERE day BETWEEN DATE '2025-07-01' AND DATE '2025-07-05' OR day = DATE '2025-07-08'
    GROUP BY day
    HAVING count(address) = count(*) AND count(tvl_usd) = count(*) AND count(DISTINCT fact) = count(*)
)
