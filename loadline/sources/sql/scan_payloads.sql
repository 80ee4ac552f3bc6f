-- uses: judged_responses
SELECT response_id, endpoint, request_key, status, reason, elapsed_ms, fetched_at, outcome,
    len(records) AS record_count, is_current
FROM judged_responses
