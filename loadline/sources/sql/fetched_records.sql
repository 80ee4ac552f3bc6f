-- Every record of every good response, as JSON.
-- uses: judged_responses
SELECT response_id, endpoint, request_key, fetched_at, is_current,
    (generate_subscripts(records, 1) - 1)::INT AS position, unnest(records) AS record
FROM judged_responses
