WITH dumps AS (
    SELECT file_name, if(json_valid(content), content, '[]')::JSON AS document
    FROM inbox_files WHERE ends_with(file_name, '.json') AND contains(lower(file_name), 'tvl')
), records AS (
    SELECT file_name, unnest(if(json_type(document, '$[0]') = 'ARRAY',
                                json_extract(document, '$[*][*]'), json_extract(document, '$[*]'))) AS item
    FROM dumps
), typed AS (
    SELECT *, list_transform(
        json_extract(item, ['$.tvl_usd', '$.apy', '$.apy_base', '$.apy_reward']),
        lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v AS DOUBLE) END) AS measures
    FROM records WHERE json_type(item) = 'OBJECT'
)
SELECT file_name, item ->> 'pool_id' AS pool_id, item ->> 'timestamp' AS ts,
       measures[1] AS tvl_usd, measures[2] AS apy, measures[3] AS apy_base, measures[4] AS apy_reward
FROM typed
