-- Terms shared by the expected results of the jobs, in DuckDB's dialect.
WITH
points AS (
    SELECT *,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d\d-\d\d') THEN try_cast(left(ts, 10) AS DATE) END AS day,
           day IS NOT NULL AND regexp_full_match(
               ts, '.{10}(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?') AS is_well_formed
    FROM pool_points
),
dated_points AS (SELECT * FROM points WHERE day IS NOT NULL),
closes AS (
    SELECT *, count(*) OVER (PARTITION BY pool_id, day) AS points
    FROM dated_points
    QUALIFY row_number() OVER (PARTITION BY pool_id, day ORDER BY ts DESC, fetched_at DESC) = 1
),

-- Both kinds of response, and the objects in the data of the good ones.
responses AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN (document -> 'status')::VARCHAR IS DISTINCT FROM '"success"' THEN 'bad_status'
                WHEN coalesce(json_array_length(document, '$.data'), 0) = 0 THEN 'no_data' END AS failure
    FROM (SELECT 'listing' AS kind, * FROM pool_responses
          UNION ALL BY NAME
          SELECT 'chart' AS kind, * FROM chart_responses)
),
response_items AS (
    SELECT kind, response_id, pool_id, position, item,
           item ->> 'timestamp' AS ts,
           list_transform(
               list_transform(json_extract(item, ['$.tvlUsd', '$.apy', '$.apyBase', '$.apyReward']),
                              lambda v: json_extract_string(v, if(json_type(v) = 'ARRAY', '$[0]', '$'))),
               lambda v: CASE WHEN regexp_full_match(v, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                              THEN try_cast(v AS DOUBLE) END) AS measures,
           measures[1] AS tvl_usd, measures[2] AS apy, measures[3] AS apy_base, measures[4] AS apy_reward
    FROM (SELECT kind, response_id, pool_id,
                 unnest(json_extract(document, '$.data[*]')) AS item,
                 generate_subscripts(json_extract(document, '$.data[*]'), 1) AS position
          FROM responses WHERE failure IS NULL)
    WHERE json_type(item) = 'OBJECT'
),
pool_records AS (
    SELECT response_id, position, item,
           item ->> 'pool' AS pool, item ->> 'project' AS protocol_slug,
           item ->> 'chain' AS chain, item ->> 'symbol' AS symbol,
           from_json(item -> 'underlyingTokens', '["VARCHAR"]') AS underlying_tokens,
           from_json(item -> 'rewardTokens', '["VARCHAR"]') AS reward_tokens,
           ts, tvl_usd, apy, apy_base, apy_reward, item ->> 'pool_old' AS pool_old
    FROM response_items WHERE kind = 'listing'
),
chart_points AS (
    SELECT response_id, position, pool_id, ts, tvl_usd, apy, apy_base, apy_reward,
           CASE WHEN regexp_matches(ts, '^\d{4}-\d\d-\d\d') THEN try_cast(left(ts, 10) AS DATE) END AS day
    FROM response_items WHERE kind = 'chart'
),
latest_charts AS (
    SELECT max(response_id) AS response_id FROM responses WHERE kind = 'chart' AND failure IS NULL GROUP BY pool_id
),
latest_chart_points AS (SELECT * FROM chart_points SEMI JOIN latest_charts USING (response_id)),

-- The three sources of pool state, each row once, with what its legacy id yields.
pool_states AS (
    SELECT *,
           pool AS pool_id,
           coalesce(protocol_slug IN (SELECT slug FROM target_projects), false) AS is_target,
           coalesce(list_filter(string_split(pool_old, '-')[1:2], lambda piece: starts_with(piece, '0x'))[1],
                    pool_old) AS pool_old_clean,
           CASE WHEN regexp_full_match(pool_old_clean, '(0x)?([0-9a-fA-F]{2})*')
                THEN '0x' || lower(regexp_replace(pool_old_clean, '^0x', '')) END AS address,
           pool_old IS NOT NULL AND address IS NULL AS has_bad_id
    FROM (SELECT DISTINCT 'pools' AS origin, * FROM pools
          UNION ALL BY NAME
          SELECT DISTINCT 'snapshots' AS origin, * FROM pool_snapshots
          UNION ALL BY NAME
          SELECT 'responses' AS origin, * EXCLUDE (position, item) FROM pool_records
          QUALIFY row_number() OVER (PARTITION BY pool ORDER BY response_id DESC, position DESC) = 1)
),
listing AS (SELECT * FROM pool_states WHERE origin = 'pools'),
snapshots AS (SELECT * FROM pool_states WHERE origin = 'snapshots'),
newest_records AS (SELECT * FROM pool_states WHERE origin = 'responses'),

facts AS (
    SELECT day, address, pool_id, protocol_slug, chain, symbol, p.tvl_usd, p.apy, p.apy_base, p.apy_reward, fetched_at
    FROM dated_points p JOIN listing USING (pool_id)
    WHERE is_target AND NOT has_bad_id
),
fetched_facts AS (
    SELECT day, address, pool_id, protocol_slug, chain, symbol, p.tvl_usd, p.apy, p.apy_base, p.apy_reward
    FROM latest_chart_points p JOIN newest_records USING (pool_id)
    WHERE day IS NOT NULL AND is_target AND NOT has_bad_id
),

versions AS (
    SELECT *,
           if(row_number() OVER timeline = 1, DATE '2022-01-01', snapshot_date) AS valid_from,
           lead(snapshot_date, 1, DATE '9999-12-31') OVER timeline AS valid_to,
           valid_to = DATE '9999-12-31' AS is_current
    FROM (SELECT *
          FROM (SELECT * REPLACE (coalesce(underlying_tokens, []) AS underlying_tokens,
                                  coalesce(reward_tokens, []) AS reward_tokens)
                FROM snapshots WHERE is_target AND snapshot_date > DATE '2022-01-01')
          QUALIFY (protocol_slug, chain, symbol, underlying_tokens, reward_tokens,
                   tvl_usd, apy, apy_base, apy_reward, pool_old)
              IS DISTINCT FROM lag((protocol_slug, chain, symbol, underlying_tokens, reward_tokens,
                                    tvl_usd, apy, apy_base, apy_reward, pool_old))
                               OVER (PARTITION BY pool ORDER BY snapshot_date))
    WINDOW timeline AS (PARTITION BY pool ORDER BY snapshot_date)
),
versioned_facts AS (
    SELECT day, pool_old_clean, p.pool_id, protocol_slug, chain, symbol,
           p.tvl_usd, p.apy, p.apy_base, p.apy_reward, valid_from, valid_to, is_current
    FROM dated_points p ASOF JOIN versions v ON p.pool_id = v.pool_id AND day >= valid_from
),

chain_entries AS (
    SELECT protocol_id, slug, name, entry.key AS chain, try_cast(entry.value AS DOUBLE) AS chain_tvl
    FROM protocols,
         json_each(if(json_valid(chain_tvls) AND regexp_matches(chain_tvls, '^\s*\{'), chain_tvls, '{}')) entry
    WHERE entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND chain_tvl > 0
),
history_entries AS (
    SELECT slug, name, chain,
           try_cast(entry ->> 'date' AS DOUBLE) AS seconds,
           try_cast(entry ->> 'totalLiquidityUSD' AS DOUBLE) AS total_tvl_usd,
           DATE '1970-01-01' + try_cast(floor(seconds / 86400) AS INTEGER) AS day
    FROM (SELECT slug, document ->> 'name' AS name, series.key AS chain,
                 unnest(json_extract(series.value, '$.tvl[*]')) AS entry
          FROM (SELECT slug, if(json_valid(body), body, '{}')::JSON AS document FROM protocol_details),
               json_each(document, '$.chainTvls') series)
    WHERE day BETWEEN DATE '2020-01-01' AND DATE '2025-07-06'
),

holdings AS (
    SELECT DISTINCT pool, protocol_slug, tvl_usd, chain, lower(item) AS token
    FROM listing, unnest(underlying_tokens) AS tokens (item)
    WHERE chain IS NOT NULL AND item IS NOT NULL
)
