-- uses: needed_requests, judged_responses
SELECT endpoint, request_key, count(*) FILTER (is_attempt) AS attempts,
    last(status ORDER BY fetched_at, response_id) FILTER (is_attempt) AS last_status,
    count(*) FILTER (NOT is_attempt AND outcome = 'good') > 0 AS has_older
FROM needed_requests
LEFT JOIN (SELECT *, fetched_at >= TIMESTAMP '2024-03-09' AS is_attempt FROM judged_responses)
    USING (endpoint, request_key)
GROUP BY endpoint, request_key
HAVING count(*) FILTER (is_attempt AND (outcome = 'good' OR status = 400)) = 0
