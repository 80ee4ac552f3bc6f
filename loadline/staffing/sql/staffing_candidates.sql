-- uses: unassigned_tasks, daily_task_hours
WITH slots AS (
    SELECT project_number, task_key, min(task_name) AS task_name
    FROM unassigned_tasks
    WHERE act_complete IS NULL AND task_key IS NOT NULL AND task_name IS NOT NULL
        AND plan_start >= TIMESTAMP '2024-03-15' AND plan_start < TIMESTAMP '2024-04-01'
    GROUP BY project_number, task_key
)
SELECT project_number, task_key,
    row_number() OVER (
        PARTITION BY project_number, task_key ORDER BY experience DESC, user_name
    )::INT AS place,
    task_name, user_name, experience
FROM slots
JOIN (SELECT DISTINCT source_project AS project_number, user_name FROM task_assignments)
    USING (project_number)
JOIN (SELECT user_name, task_name, count(*) AS experience FROM daily_task_hours GROUP BY ALL)
    USING (user_name, task_name)
QUALIFY place <= 3
