SELECT date_trunc('minute', fetched_at) AS window_start, count(*) AS responses, count(failure) AS failures,
       count(failure) / count(*) AS error_rate, 100 * count(failure) >= count(*) AS alert
FROM responses WHERE kind = 'chart'
GROUP BY 1
