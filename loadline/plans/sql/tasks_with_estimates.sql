-- uses: projects_with_tasks, user_task_estimates
SELECT t.* EXCLUDE (description), estimate, description
FROM projects_with_tasks t
LEFT JOIN user_task_estimates USING (user_name, task_name)
