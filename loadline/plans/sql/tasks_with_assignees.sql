-- uses: tasks_with_completion
SELECT t.source_project, t.task_key, project_number, task_name, user_name, act_start, act_complete,
    plan_start, plan_complete, description
FROM tasks_with_completion t
LEFT JOIN task_assignments a
    ON t.source_project = a.source_project AND t.task_key IS NOT DISTINCT FROM a.task_key
