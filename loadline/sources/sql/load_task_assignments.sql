-- uses: fetched_assignees
SELECT source_project, task_key, user_name FROM fetched_assignees WHERE is_current
