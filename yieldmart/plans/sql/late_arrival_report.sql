SELECT day, count(*) AS readings, count(*) FILTER (delay > 1) AS late_readings,
       count(*) FILTER (fetches > 1) AS refetched_readings, count(*) FILTER (variants > 1) AS revised_readings,
       max(delay)::INTEGER AS max_delay_days
FROM (SELECT day, make_timestamp(epoch_us(min(fetched_at)))::DATE - day AS delay, count(DISTINCT fetched_at) AS fetches,
             count(DISTINCT (tvl_usd, apy, apy_base, apy_reward)) AS variants
      FROM dated_points GROUP BY pool_id, ts, day)
GROUP BY day
