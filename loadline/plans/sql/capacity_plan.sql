-- uses: tasks_with_estimates
SELECT * FROM tasks_with_estimates WHERE regexp_matches(task_name, '[Cc}]lient') IS NOT TRUE
