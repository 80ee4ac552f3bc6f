-- Each account's calls, cut at every silence of more than 15 minutes.
WITH gaps AS (
    SELECT *, called_at - lag(called_at) OVER (PARTITION BY quota_key ORDER BY called_at) AS gap
    FROM (SELECT DISTINCT * FROM api_calls)
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 15 MINUTE) OVER (
        PARTITION BY quota_key ORDER BY called_at
    ) AS run
    FROM gaps
)
SELECT quota_key, min(called_at) AS first_call, max(called_at) AS last_call, count(*) AS calls,
    count(*) FILTER (endpoint = 'report') AS report_calls,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failures
FROM numbered
GROUP BY quota_key, run
