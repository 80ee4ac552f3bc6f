-- uses: needed_requests, judged_responses
SELECT endpoint, request_key, max(fetched_at) FILTER (outcome = 'good') AS answered_at,
    max(fetched_at) AS last_tried_at, (DATE '2024-03-10' - answered_at::DATE)::INT AS age_days
FROM needed_requests
LEFT JOIN judged_responses USING (endpoint, request_key)
GROUP BY endpoint, request_key
