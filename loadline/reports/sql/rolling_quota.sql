SELECT call_id, quota_key, called_at, calls, greatest(5 - calls, 0) AS remaining,
    calls >= 5 AS overloaded, CASE WHEN calls >= 5 THEN oldest + INTERVAL 15 MINUTE END AS retry_at
FROM (
    SELECT *, count(*) OVER recent AS calls, min(called_at) OVER recent AS oldest
    FROM (SELECT DISTINCT * FROM api_calls WHERE endpoint = 'report')
    WINDOW recent AS (PARTITION BY quota_key ORDER BY called_at RANGE INTERVAL 15 MINUTE PRECEDING)
)
