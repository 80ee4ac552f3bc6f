-- uses: typed_tasks, typed_completions
SELECT t.source_project, t.task_key, project_number, task_name, act_start, act_complete, plan_start,
    plan_complete, description
FROM typed_tasks t
LEFT JOIN typed_completions c
    ON t.source_project = c.source_project AND t.task_key IS NOT DISTINCT FROM c.task_key
