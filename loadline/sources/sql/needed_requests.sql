-- The requests that the current employee list and report call for.
-- uses: employee_keys, reported_projects
SELECT 'timesheet' AS endpoint, employee_key AS request_key
FROM employee_keys
WHERE employee_key IS NOT NULL
UNION SELECT unnest(['tasks', 'task']), project_number FROM reported_projects
