-- uses: recent_projects, tasks_with_assignees
SELECT project_number, t.* EXCLUDE (project_number)
FROM recent_projects
LEFT JOIN tasks_with_assignees t USING (project_number)
