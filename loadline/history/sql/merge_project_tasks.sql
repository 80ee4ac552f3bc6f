-- uses: typed_tasks, judged_responses, load_project_tasks
SELECT *, 'stored' AS origin
FROM typed_tasks
WHERE source_project NOT IN (
    SELECT request_key FROM judged_responses WHERE endpoint = 'tasks' AND is_current
)
UNION ALL
SELECT * EXCLUDE (position), 'fetched' FROM load_project_tasks
