-- The plan that the whole run publishes.
-- uses: reported_projects, task_set, effort_estimates
SELECT project_number, t.* EXCLUDE (project_number, description), estimate, description
FROM reported_projects
LEFT JOIN task_set t USING (project_number)
LEFT JOIN (
    SELECT user_name, task_name, avg(estimate) AS estimate FROM effort_estimates GROUP BY ALL
) USING (user_name, task_name)
WHERE regexp_matches(task_name, '[Cc}]lient') IS NOT TRUE
