-- Calls, failures and response times per endpoint and hour.
SELECT endpoint, date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (status = 429) AS throttled, avg(elapsed_ms) AS mean_ms,
    max(elapsed_ms) AS max_ms
FROM (SELECT DISTINCT * FROM api_calls)
GROUP BY 1, 2
