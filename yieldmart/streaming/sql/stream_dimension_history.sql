WITH openings AS (
    SELECT * FROM snapshots WHERE snapshot_date > DATE '2022-01-01'
    QUALIFY (protocol_slug, chain, symbol, pool_old)
        IS DISTINCT FROM lag((protocol_slug, chain, symbol, pool_old)) OVER (PARTITION BY pool ORDER BY snapshot_date)
)
SELECT pool_id, protocol_slug, chain, symbol, pool_old,
       if(row_number() OVER timeline = 1, DATE '2022-01-01', snapshot_date) AS valid_from,
       lead(snapshot_date, 1, DATE '9999-12-31') OVER timeline AS valid_to,
       valid_to = DATE '9999-12-31' AS is_current
FROM openings
WINDOW timeline AS (PARTITION BY pool ORDER BY snapshot_date)
