WITH RECURSIVE sightings AS (
    SELECT DISTINCT pool, chain, nullif(address, '0x') AS address FROM pool_states WHERE origin <> 'responses'
), links AS (
    SELECT DISTINCT a.pool AS here, b.pool AS there FROM sightings a JOIN sightings b USING (chain, address)
), reach (pool, other) AS (
    SELECT pool, pool FROM sightings
    UNION
    SELECT pool, there FROM reach JOIN links ON other = here
)
SELECT pool, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY pool
