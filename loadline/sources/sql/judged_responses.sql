-- Each response once, with its outcome, its list of records, and whether it is the current one.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '/data/' || endpoint) END AS list
    FROM (SELECT DISTINCT * FROM api_responses)
), judged AS (
    SELECT *, CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN NOT coalesce(json_valid(body), false) THEN 'malformed_json'
        WHEN json_type(list) IS DISTINCT FROM 'ARRAY' THEN 'wrong_shape'
        ELSE 'good' END AS outcome
    FROM parsed
)
SELECT * EXCLUDE (list), CASE WHEN outcome = 'good' THEN json_extract(list, '$[*]') END AS records,
    outcome = 'good' AND 1 = row_number() OVER (
        PARTITION BY endpoint, request_key, outcome ORDER BY fetched_at DESC, response_id DESC
    ) AS is_current
FROM judged
