-- uses: projects_with_tasks
SELECT * FROM projects_with_tasks WHERE regexp_matches(task_name, '[Cc}]lient') IS NOT TRUE
