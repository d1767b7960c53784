SELECT *, len(failed_rules) = 0 AS is_valid
FROM (
    SELECT snapshot_date, pool,
           list_filter(coalesce(underlying_tokens, []), lambda token: token IS NOT NULL) AS underlying_tokens,
           list_filter(coalesce(reward_tokens, []), lambda token: token IS NOT NULL) AS reward_tokens,
           list_where(
               ['missing_field', 'bad_timestamp', 'negative_measure', 'duplicate_pool'],
               [protocol_slug || chain || symbol || ts IS NULL,
                ts IS NOT NULL AND NOT (try_cast(left(ts, 10) AS DATE) IS NOT NULL AND regexp_full_match(
                    ts, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?)?')),
                least(tvl_usd, apy, apy_base, apy_reward, 0) < 0,
                count(*) OVER (PARTITION BY snapshot_date, pool) > 1]) AS failed_rules
    FROM pool_snapshots
)
