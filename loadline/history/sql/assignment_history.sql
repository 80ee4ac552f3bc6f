-- uses: judged_responses, fetched_assignees
WITH versions AS (
    SELECT max(response_id) AS response_id, fetched_at, row_number() OVER in_order AS number,
        lead(fetched_at) OVER in_order AS replaced_at
    FROM judged_responses
    WHERE endpoint = 'tasks' AND outcome = 'good'
    GROUP BY request_key, fetched_at
    WINDOW in_order AS (PARTITION BY request_key ORDER BY fetched_at)
), held AS (
    SELECT *, number - dense_rank() OVER (
        PARTITION BY source_project, task_key, user_name ORDER BY number
    ) AS run
    FROM fetched_assignees
    JOIN versions USING (response_id)
    WHERE task_key IS NOT NULL AND user_name IS NOT NULL
)
SELECT source_project, task_key, user_name, min(fetched_at) AS valid_from,
    last(replaced_at ORDER BY number) AS valid_to
FROM held
GROUP BY source_project, task_key, user_name, run
