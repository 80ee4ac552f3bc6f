-- uses: first_projects, tasks_with_assignees, user_task_estimates
SELECT project_number, t.* EXCLUDE (project_number, description), estimate, description
FROM recent_projects
LEFT JOIN (
    SELECT *
    FROM tasks_with_assignees
    WHERE source_project IN (SELECT project_number FROM first_projects)
) t USING (project_number)
LEFT JOIN user_task_estimates USING (user_name, task_name)
WHERE regexp_matches(task_name, '[Cc}]lient') IS NOT TRUE
