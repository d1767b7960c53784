WITH marked AS (
    SELECT *, (protocol_slug, chain, symbol, underlying_tokens, reward_tokens, pool_old) AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY pool ORDER BY snapshot_date) AS opens
    FROM snapshots WHERE snapshot_date > DATE '2022-01-01'
), runs AS (
    SELECT pool_id, protocol_slug, chain, symbol, underlying_tokens, reward_tokens, pool_old, run,
           min(snapshot_date) AS opened, count(*) AS sightings
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY pool ORDER BY snapshot_date) AS run FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (run, opened, sightings),
       if(run = 1, DATE '2022-01-01', opened) AS valid_from,
       lead(opened, 1, DATE '9999-12-31') OVER (PARTITION BY pool_id ORDER BY run) AS valid_to,
       valid_to = DATE '9999-12-31' AS is_current,
       sightings AS snapshots
FROM runs
