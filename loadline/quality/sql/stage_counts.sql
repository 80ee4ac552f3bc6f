-- uses: client_estimates, recent_projects
SELECT 'employees' AS stage, count(*) AS row_count FROM employees
UNION ALL SELECT 'named_entries', count(*) FROM named_time_entries
UNION ALL SELECT 'task_hours', count(*) FROM daily_task_hours
UNION ALL SELECT 'estimates', count(*) FROM client_estimates
UNION ALL SELECT 'projects', count(*) FROM recent_projects
