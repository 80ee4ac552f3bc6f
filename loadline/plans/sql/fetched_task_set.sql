-- Tasks with their completions and assignees, for every project that has a current response.
-- uses: load_project_tasks, load_task_completions, load_task_assignments
SELECT t.source_project, t.task_key, project_number, task_name, user_name, act_start, act_complete,
    plan_start, plan_complete, description
FROM load_project_tasks t
LEFT JOIN load_task_completions c
    ON t.source_project = c.source_project AND t.task_key IS NOT DISTINCT FROM c.task_key
LEFT JOIN load_task_assignments a
    ON t.source_project = a.source_project AND t.task_key IS NOT DISTINCT FROM a.task_key
