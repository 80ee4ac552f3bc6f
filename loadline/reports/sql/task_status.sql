-- uses: typed_tasks, typed_completions
WITH condensed AS (
    SELECT source_project, task_key, min(task_name) AS task_name, min(act_start) AS act_start,
        max(act_complete) AS act_complete, min(plan_start) AS plan_start,
        max(plan_complete) AS plan_complete, count(DISTINCT user_name) AS assignees
    FROM typed_tasks
    LEFT JOIN typed_completions USING (source_project, task_key)
    LEFT JOIN task_assignments USING (source_project, task_key)
    WHERE task_key IS NOT NULL
    GROUP BY source_project, task_key
)
SELECT *, CASE
    WHEN act_complete IS NOT NULL THEN 'finished'
    WHEN plan_complete < TIMESTAMP '2024-03-10' THEN 'overdue'
    WHEN act_start IS NOT NULL THEN 'started'
    ELSE 'waiting' END AS state
FROM condensed
